"""Analytics beyond the standard reports: sales, buyers, market baskets, logistics and approximate queries."""
