"""A chat template that prevents marker injection and round-trips every conversation losslessly."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``{role_start}{role}{role_end}{text}{turn_end}``.

    Control strings (the markers and ``reserved`` strings) in a role or text are escaped with a backslash after their
    first character, so ``</s>`` becomes ``<\\/s>``. Already escaped occurrences get another backslash, which keeps
    escaping reversible. All other text is unchanged.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self) -> None:
        controls = self._controls
        if (
            len(set(self.markers)) < len(self.markers)
            or any(len(control) < 2 or "\\" in control for control in controls)
            or any(
                control[0] in other[1:] for control in controls for other in controls
            )
            or any(
                control != other and other.startswith(control)
                for control in controls
                for other in controls
            )
        ):
            raise ValueError(
                "control strings need two characters and no backslash, and must be unable to overlap"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The three turn delimiters, in order."""
        return self.role_start, self.role_end, self.turn_end

    def escape(self, text: str) -> str:
        """Escape every control string in the text."""
        return self._lookalikes.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        """Restore text escaped by :meth:`escape`."""
        return self._lookalikes.sub(lambda match: match[0].replace("\\", "", 1), text)

    def format(self, turns: Iterable[tuple[str, str]]) -> str:
        """Render a conversation's ``(role, text)`` turns as a single string."""
        start, separator, end = self.markers
        return "".join(
            f"{start}{self.escape(role)}{separator}{self.escape(text)}{end}"
            for role, text in turns
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse the output of :meth:`format` back into ``(role, text)`` turns."""
        start, separator, end = self.markers
        turns = (
            turn.removeprefix(start).split(separator)
            for turn in formatted.split(end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.markers + self.reserved

    @cached_property
    def _lookalikes(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(control[0])}\\*{re.escape(control[1:])}"
            for control in self._controls
        )
        return re.compile("|".join(patterns))
