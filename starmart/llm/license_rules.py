"""Rules for detecting licenses and other rights statements, in descending order of priority.

Each line defines a label, comma-separated prefilter keywords (a text must contain at least one), and a regular
expression. Patterns run on normalised text: lower-case words separated by single spaces, with no punctuation, so
``GPL-3.0+`` becomes ``gpl 3 0``. They match whole words, and every match must contain one of the rule's keywords.
Upper-case placeholders expand to the pattern fragments below.
"""

import re
from typing import NamedTuple

TOP_PRIORITY = 100

_PATTERN_FRAGMENTS = {
    "LICENSE": r"licen[cs]e",
    "VERSION": r"(?:version |ver |v ?)?",
    "NUMBER": r"(?: (?:version |ver |v ?)?[1-4] [0-9])?",
    "SPDX": r"spdx license identifier",
    "ONLY": r"(?: only| or later)?",
    "GRANTED": (
        r"(?:licen[cs]ed|released|distributed|published|available|provided) under(?: the terms of)?(?: the| an?)?"
    ),
    "GAP": r"(?: [^ ]+){0,8}?",
    "CC": r"creative commons(?: licen[cs]e)?",
    "NC": r"non ?commercial",
    "ND": r"no ?deriv(?:s|atives|ative works)",
    "SA": r"share ?alike",
    "OSI": r"opensource org licenses?",
}


class Rule(NamedTuple):
    """Reports ``label`` for each match of ``pattern`` in texts that contain at least one of the ``keywords``."""

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(priority: int, lines: str) -> tuple[Rule, ...]:
    """Parse lines in this module's rule format into rules with the given priority (at most ``TOP_PRIORITY``)."""
    expanded = re.sub(r"<([A-Z]+)>", lambda match: _PATTERN_FRAGMENTS[match[1]], lines)
    fields = (line.split(None, 2) for line in expanded.strip().splitlines())
    return tuple(
        Rule(label, priority, tuple(keywords.split(",")), pattern)
        for label, keywords, pattern in fields
    )


# Machine-readable SPDX identifiers.
SPDX_RULES = parse_rules(
    TOP_PRIORITY,
    r"""
0bsd             spdx  <SPDX> 0bsd
afl              spdx  <SPDX> afl [1-3] [0-2]
agpl             spdx  <SPDX> agpl [13] 0<ONLY>
apache           spdx  <SPDX> apache [12] [01]
artistic         spdx  <SPDX> artistic [12] 0(?: perl)?
blue-oak         spdx  <SPDX> blueoak 1 0 0
boost            spdx  <SPDX> bsl 1 0
bsd-2-clause     spdx  <SPDX> bsd 2 clause(?: patent| freebsd| netbsd)?
bsd-3-clause     spdx  <SPDX> bsd 3 clause(?: clear| attribution)?
bsd-4-clause     spdx  <SPDX> bsd 4 clause(?: uc)?
business-source  spdx  <SPDX> busl 1 1
cc-by            spdx  <SPDX> cc by [1-4] [05]
cc-by-nc         spdx  <SPDX> cc by nc [1-4] [05]
cc-by-nc-nd      spdx  <SPDX> cc by nc nd [1-4] [05]
cc-by-nc-sa      spdx  <SPDX> cc by nc sa [1-4] [05]
cc-by-nd         spdx  <SPDX> cc by nd [1-4] [05]
cc-by-sa         spdx  <SPDX> cc by sa [1-4] [05]
cc0              spdx  <SPDX> cc0 1 0
cddl             spdx  <SPDX> cddl 1 [01]
cecill           spdx  <SPDX> cecill (?:[12] [01]|[bc])
epl              spdx  <SPDX> epl [12] 0
eupl             spdx  <SPDX> eupl 1 [0-2]
gfdl             spdx  <SPDX> gfdl 1 [1-3]<ONLY>
gpl              spdx  <SPDX> gpl [1-3] 0<ONLY>
isc              spdx  <SPDX> isc
lgpl             spdx  <SPDX> lgpl [23] [01]<ONLY>
mit              spdx  <SPDX> mit
mit-0            spdx  <SPDX> mit 0
mpl              spdx  <SPDX> mpl [12] [01]
ms-pl            spdx  <SPDX> ms pl
ncsa             spdx  <SPDX> ncsa
odbl             spdx  <SPDX> odbl 1 0
ofl              spdx  <SPDX> ofl 1 [01]
openssl          spdx  <SPDX> openssl
postgresql       spdx  <SPDX> postgresql
psf              spdx  <SPDX> (?:psf|python) 2 0
sspl             spdx  <SPDX> sspl 1 0
unlicense        spdx  <SPDX> unlicense
upl              spdx  <SPDX> upl 1 0
wtfpl            spdx  <SPDX> wtfpl
zlib             spdx  <SPDX> zlib
""",
)

# Statements that a license does not apply. These take priority over the license name they contain.
NEGATION_RULES = parse_rules(
    95,
    r"""
denied  gpl,lgpl,agpl    (?:not|no longer|never) <GRANTED> (?:gnu )?[al]?gpl
denied  gnu              (?:not|no longer|never) <GRANTED> gnu (?:lesser |affero )?general public <LICENSE>
denied  license,licence  (?:not|no longer|never) <GRANTED> (?:mit|apache|bsd|isc|mozilla public) <LICENSE>
denied  commons,cc       (?:not|no longer|never) (?:<GRANTED>|covered by(?: the| a)?) (?:creative commons|cc by)
denied  domain           (?:not|no longer|never)(?: yet)? (?:in|part of) the public domain
""",
)

# Excerpts from license texts and their standard notices.
LICENSE_TEXT_RULES = parse_rules(
    90,
    r"""
0bsd             hereby          for any purpose with or without fee is hereby granted the software is provided as is
agpl             affero          under the terms of the gnu affero general public <LICENSE> as published by
agpl             remotely        prominently offer all users interacting with it remotely through a computer network
apache           compliance      the license you may not use this file except in compliance with the license
apache           asf             licensed to the apache software foundation asf under one or more contributor
apache           reproduction    terms and conditions for use reproduction and distribution
artistic         semblance       maintains some semblance of artistic control over the development
artistic         perl            under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
beerware         beer            you think this stuff is worth it you can buy (?:me|us) a beer in return
boost            executable      solely in the form of machine executable object code generated by a source language
bsd              redistribution  redistribution and use in source and binary forms with or without modifications?
bsd-3-clause     endorse         be used to endorse or promote products derived from this software without
bsd-4-clause     advertising     all advertising materials mentioning features or use of this software must display
business-source  anniversary     effective on the change date or the fourth anniversary of the first publicly
cc0              waived          has waived all copyright and related or neighbou?ring rights to
cc0              dedicated       has dedicated the work to the public domain by waiving all of (?:his or her|their) rights
cddl             cddl            include this cddl header in each file
commons-clause   sell            the license does not grant to you the right to sell the software
elastic          hosted          you may not provide the software to third parties as a hosted or managed service
epl              eclipse         accompanying materials are made available under the terms of the eclipse public <LICENSE>
eupl             eupl            approved by the european commission subsequent versions of the eupl
fsf-permissive   royalty         copying and distribution of this file<GAP> permitted in any medium without royalty
gfdl             invariant       with no invariant sections (?:with )?no front cover texts and (?:with )?no back cover texts
gpl              gnu             under the terms of the gnu general public <LICENSE>(?: version [1-3])? as published by
gpl              gnu             you should have received a copy of the gnu general public <LICENSE>
hpnd             supporting      both that copyright notice and this permission notice appear in supporting documentation
isc              hereby          for any purpose with or without fee is hereby granted provided that the above copyright
json             evil            the software shall be used for good not evil
lgpl             gnu             under the terms of the gnu (?:lesser|library) general public <LICENSE> as published by
lgpl             gnu             you should have received a copy of the gnu (?:lesser|library) general public <LICENSE>
lppl             lppl            this work has the lppl maintenance status
mit              obtaining       permission is hereby granted free of charge to any person obtaining a copy of this software
mit              substantial     permission notice shall be included in all copies or substantial portions of the software
mpl              mozilla         this source code form is subject to the terms of the mozilla public <LICENSE>
mpl              mpl             if a copy of the mpl was not distributed with this file
ms-pl            governs         this license governs use of the accompanying software if you use the software you accept
ofl              font            neither the font software nor any of its individual components<GAP> may be sold by itself
openssl          openssl         includes software developed by the openssl project for use in the openssl toolkit
postgresql       hereby          without fee and without a written agreement is hereby granted
public-domain    blessing        in place of a legal notice here is a blessing
unlicense        unencumbered    this is free and unencumbered software released into the public domain
vim              uganda          encouraged to make a donation (?:to|for) needy children in uganda
zlib             misrepresented  the origin of this software must not be misrepresented
""",
)

# URLs where licenses are published.
URL_RULES = parse_rules(
    80,
    r"""
agpl           gnu              gnu org licenses agpl
apache         apache           apache org licenses license [12] [01]
apache         opensource       <OSI> apache ?2 0
artistic       perlfoundation   perlfoundation org artistic license
boost          boost            boost org license 1 0
bsd-2-clause   opensource       <OSI> bsd (?:2 clause|license)
bsd-3-clause   opensource       <OSI> bsd 3 clause
cc-by          creativecommons  creativecommons org licenses by [1-4] [05]
cc-by-nc       creativecommons  creativecommons org licenses by nc [1-4] [05]
cc-by-nc-nd    creativecommons  creativecommons org licenses by (?:nc nd|nd nc) [1-4] [05]
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa [1-4] [05]
cc-by-nd       creativecommons  creativecommons org licenses by nd [1-4] [05]
cc-by-sa       creativecommons  creativecommons org licenses by sa [1-4] [05]
cc0            creativecommons  creativecommons org publicdomain zero 1 0
cecill         cecill           cecill info licences
epl            eclipse          eclipse org legal epl(?: v?[12] ?0)?
eupl           joinup           joinup ec europa eu<GAP> eupl
gfdl           gnu              gnu org (?:licenses|copyleft) fdl
gpl            gnu              gnu org (?:licenses|copyleft)(?: old licenses)? gpl
isc            opensource       <OSI> isc
lgpl           gnu              gnu org (?:licenses|copyleft)(?: old licenses)? (?:lgpl|lesser)
lppl           lppl             latex project org lppl
mit            opensource       <OSI> mit(?: license)?
mpl            mozilla          mozilla org(?: en us)? mpl<NUMBER>
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
ofl            sil              scripts sil org ofl
ogl            nationalarchives nationalarchives gov uk doc open government licence
pddl           opendatacommons  opendatacommons org licenses pddl
public-domain  creativecommons  creativecommons org publicdomain mark 1 0
unlicense      unlicense        unlicense org
wtfpl          wtfpl            wtfpl net
""",
)

# License variants whose names extend a base license name, in English, German, French and Spanish.
VARIANT_RULES = parse_rules(
    70,
    r"""
agpl          affero         (?:gnu )?affero (?:general public <LICENSE>|gpl)
bsd-2-clause  bsd            (?:(?:2|two) clause|simplified) bsd(?: <LICENSE>)?|bsd 2 clause
bsd-2-clause  freebsd        freebsd <LICENSE>
bsd-3-clause  bsd            (?:3|three) clause bsd(?: <LICENSE>)?|(?:new|revised|modified) bsd <LICENSE>|bsd 3 clause
bsd-4-clause  bsd            (?:4|four) clause bsd(?: <LICENSE>)?|(?:original|old) bsd <LICENSE>|bsd 4 clause
0bsd          bsd            (?:bsd zero clause|zero clause bsd)(?: <LICENSE>)?
cc-by-nc      nc             cc by nc<NUMBER>
cc-by-nc      commons        <CC> attribution <NC>
cc-by-nc      namensnennung  namensnennung nicht ?kommerziell
cc-by-nc      commerciale    (?:attribution|paternité) pas d(?: |’)utilisation commerciale
cc-by-nc      atribución     atribución no ?comercial
cc-by-nc-nd   nc             cc by nc nd<NUMBER>
cc-by-nc-nd   attribution    (?:<CC> )?attribution <NC> <ND>
cc-by-nc-nd   namensnennung  namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-nd   commerciale    (?:attribution|paternité) pas d(?: |’)utilisation commerciale pas de modification
cc-by-nc-nd   atribución     atribución no ?comercial sin ?(?:derivadas|obra ?derivada)
cc-by-nc-sa   nc             cc by nc sa<NUMBER>
cc-by-nc-sa   attribution    (?:<CC> )?attribution <NC> <SA>
cc-by-nc-sa   namensnennung  namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-sa   commerciale    (?:attribution|paternité) pas d(?: |’)utilisation commerciale partage dans les mêmes conditions
cc-by-nc-sa   atribución     atribución no ?comercial compartir ?igual
cc-by-nd      cc             cc by nd<NUMBER>
cc-by-nd      attribution    (?:<CC> )?attribution <ND>
cc-by-nd      namensnennung  namensnennung keine ?bearbeitung(?:en)?
cc-by-sa      cc             cc by sa<NUMBER>
cc-by-sa      attribution    (?:<CC> )?attribution <SA>
cc-by-sa      namensnennung  namensnennung weitergabe unter gleichen bedingungen
cc-by-sa      partage        (?:attribution|paternité) partage (?:dans les mêmes conditions|à l(?: |’)identique)
cc-by-sa      atribución     atribución compartir ?igual
gpl-linking   classpath      (?:(?:gnu )?general public <LICENSE>|gpl(?:v2)?)<GAP> with (?:the )?(?:gnu )?classpath exception
gpl-linking   gcc            gcc runtime library exception
lgpl          lesser,library (?:gnu )?(?:lesser|library) (?:gnu )?(?:general public <LICENSE>|gpl)
mit-0         attribution    mit no attribution(?: <LICENSE>)?
""",
)

# The four most commonly audited license names, in their standard spelling.
COMMON_NAME_RULES = parse_rules(
    60,
    r"""
gpl     gnu      gnu general public license
apache  apache   apache license
cc-by   cc       cc by
mit     license  mit license
""",
)

NAME_RULES = parse_rules(
    60,
    r"""
afl              academic        academic free <LICENSE>
apache           apache          apache (?:software <LICENSE>|licence|<VERSION>2(?: 0)? <LICENSE>)
apsl             apple           apple public source <LICENSE>
artistic         artistic        artistic <LICENSE> <VERSION>[12] 0|perl artistic <LICENSE>
blue-oak         oak             blue oak model <LICENSE>
boost            boost           boost software <LICENSE>
bsd              bsd             bsd(?: style| like)? <LICENSE>
business-source  business        business source <LICENSE>
cc-by            commons         <CC> (?:attribution|namensnennung|paternité|atribución|reconocimiento)
cc0              commons         <CC> (?:zero|cc0)
cddl             development     common development and distribution <LICENSE>
cdla             community       community data <LICENSE> agreement
cecill           cecill          <LICENSE> cecill|cecill(?: [bc])? (?:free software )?<LICENSE>
commons-clause   commons         commons clause <LICENSE> condition
cpl              common          common public <LICENSE>
dl-de            datenlizenz     datenlizenz deutschland(?: namensnennung| zero)?
ecl              educational     educational community <LICENSE>
edl              eclipse         eclipse distribution <LICENSE>
elastic          elastic         elastic <LICENSE><NUMBER>
epl              eclipse         eclipse public <LICENSE>
etalab           ouverte         licence ouverte (?:open licence|etalab|<VERSION>[12] 0)
eupl             european        european union public <LICENSE>
free-art         libre           licence art libre
gfdl             gnu             gnu free documentation <LICENSE>
gfdl             gnu             gnu lizenz für freie dokumentation|licence de documentation libre gnu
gpl              gnu             gnu (?:general public licence|public <LICENSE>)
gpl              gnu             licence publique générale gnu|licencia pública general (?:de )?gnu
hippocratic      hippocratic     hippocratic <LICENSE>
isc              isc             isc <LICENSE>
lppl             latex           latex project public <LICENSE>
mit              expat,x11       (?:expat|x11) <LICENSE>
mit              licence,licencia mit licence|licen(?:ce|cia) mit
mpl              mozilla         mozilla public <LICENSE>
ms-pl            microsoft       microsoft (?:public|permissive) <LICENSE>
ms-rl            reciprocal      microsoft reciprocal <LICENSE>
mulan            mulan           mulan (?:permissive software <LICENSE>|psl)
ncsa             ncsa            (?:university of )?illinois ncsa open source <LICENSE>
odbl             database        open (?:data commons open )?database <LICENSE>
odc-by           commons         open data commons attribution <LICENSE>
ofl              font            (?:sil )?open font <LICENSE>
ogl              government      open government <LICENSE>
openssl          openssl,ssleay  (?:openssl|ssleay) <LICENSE>
osl              software        open software <LICENSE> <VERSION>[1-3] [01]
pddl             dedication      (?:open data commons )?public domain dedication and <LICENSE>
php              php             php <LICENSE> <VERSION>3 01?
polyform         polyform        polyform (?:noncommercial|shield|strict|perimeter|small business|free trial) <LICENSE>
postgresql       postgresql      postgresql <LICENSE>
psf              python          python software foundation <LICENSE>
rail             rail,openrail   (?:creativeml|bigscience|bigcode) (?:open ?)?rail(?: m)?
sspl             server          server side public <LICENSE>
unicode          unicode         unicode (?:inc )?<LICENSE> (?:agreement|v3)
upl              permissive      universal permissive <LICENSE>
w3c              w3c             w3c (?:software|document)(?: and document)?(?: notice and)? <LICENSE>
zlib             zlib            zlib(?: libpng)? <LICENSE>
zpl              zope            zope public <LICENSE>
""",
)

ABBREVIATION_RULES = parse_rules(
    50,
    r"""
agpl       agpl,agplv3         agpl <VERSION>3|agplv3|(?:<GRANTED>|gnu) agpl
apache     apache              <GRANTED> apache <VERSION>2(?: 0)?
bsd        bsd                 <GRANTED> bsd|bsd licen[cs]ed
cc0        cc0                 cc0(?: 1 0)?(?: universal)?
cddl       cddl                cddl <VERSION>1 [01]|<GRANTED> cddl
epl        epl                 epl <VERSION>[12] 0|<GRANTED> epl
eupl       eupl                eupl <VERSION>1 [0-2]|<GRANTED> eupl
gfdl       gfdl,fdl            gfdl <VERSION>1 [1-3]|<GRANTED> gfdl|gnu fdl
gpl        gpl,gplv2,gplv3     gpl <VERSION>[23]|gplv[23]|(?:<GRANTED>|gnu) gpl|gpl licen[cs]ed?
lgpl       lgpl,lgplv2,lgplv3  lgpl <VERSION>[23]|lgplv[23]|(?:<GRANTED>|gnu) lgpl
mit        licensed,licenced   mit licen[cs]ed|licen[cs]ed under mit
mpl        mpl                 mpl <VERSION>[12] [01]|<GRANTED> mpl
odbl       odbl                odbl<NUMBER>
unlicense  unlicense           the unlicense
wtfpl      wtfpl               wtfpl
""",
)

# Rights notices that do not name a specific license.
NOTICE_RULES = parse_rules(
    30,
    r"""
all-rights-reserved  reserved         all rights (?:are )?reserved
all-rights-reserved  vorbehalten      alle rechte vorbehalten
all-rights-reserved  droits           tous droits r(?:é|e)serv(?:é|e)s
all-rights-reserved  reservados       todos los derechos reservados|reservados todos los derechos
all-rights-reserved  direitos         todos os direitos reservados
all-rights-reserved  riservati        tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden     alle rechten voorbehouden
all-rights-reserved  wszelkie         wszelkie prawa zastrze(?:ż|z)one
creative-commons     commons          <GRANTED> creative commons|creative commons <LICENSE>
creative-commons     reserved         some rights reserved
no-copying           reproduced       no part of this [^ ]+ may be reproduced
no-copying           rewritten        may not be published broadcast rewritten or redistributed
no-copying           prohibited       unauthori[sz]ed (?:copying|reproduction|distribution)<GAP> is (?:strictly )?prohibited
no-copying           nachdruck        nachdruck<GAP> (?:verboten|nur mit (?:schriftlicher )?genehmigung)
no-copying           interdite        (?:toute )?reproduction<GAP> interdite
no-copying           prohibida        prohibida (?:su|la) reproducción
no-mining            mining           (?:rights (?:are )?reserved|reserves?<GAP> rights?)<GAP> text and data mining
no-mining            train,training   (?:may|must|shall) not be used (?:to train|for training)<GAP> (?:models?|systems?)
non-commercial       commercial,noncommercial for (?:personal (?:and )?)?<NC> (?:use|purposes) only
non-commercial       commercial       not for commercial use|commercial use is (?:strictly )?(?:prohibited|not permitted)
proprietary          proprietary      proprietary and confidential|confidential and proprietary
proprietary          agreement        end user <LICENSE> agreement
public-domain        domain           (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain        domain           this (?:work|file|text|document|image|code|software) is in the public domain
public-domain        government       work of the (?:us|u s|united states) (?:federal )?government<GAP> not subject to copyright
research-only        research         for (?:academic |<NC> )?research (?:use|purposes) only
""",
)

RULES = (
    SPDX_RULES
    + NEGATION_RULES
    + LICENSE_TEXT_RULES
    + URL_RULES
    + VARIANT_RULES
    + COMMON_NAME_RULES
    + NAME_RULES
    + ABBREVIATION_RULES
    + NOTICE_RULES
)
