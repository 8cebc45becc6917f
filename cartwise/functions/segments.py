"""Rule-based RFM segments.

A segment rule is a name and a predicate over the three quintile scores
``(r, f, m)``, each 1..5. Rules are tried in order and the first that holds
names the segment; a household no rule catches is ``Others``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Callable[[Column, Column, Column], Column]]

OTHERS = "Others"

# The default rules, in priority order: (segment name, condition on R, F, M).
DEFAULT_SEGMENT_RULES: tuple[Rule, ...] = (
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal", lambda r, f, m: (f >= 4) & (r >= 3)),
    ("Potential Loyalists", lambda r, f, m: (r >= 4) & f.between(2, 3)),
    ("At Risk", lambda r, f, m: r.between(2, 3) & (f >= 2) & (m >= 2)),
    ("New Customers", lambda r, f, m: (r == 5) & (f == 1)),
    ("Lost", lambda r, f, m: r == 1),
    ("One-time Buyers", lambda r, f, m: r.between(2, 4) & (f == 1)),
    ("Low Value", lambda r, f, m: r.between(2, 3) & (f >= 2) & (m == 1)),
)

SEGMENT_NAMES: tuple[str, ...] = tuple(name for name, _ in DEFAULT_SEGMENT_RULES)

# The same default rules as a SQL CASE over columns r_score, f_score, m_score.
SEGMENT_CASE_SQL = """CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN f_score >= 4 AND r_score >= 3 THEN 'Loyal'
    WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
    WHEN r_score BETWEEN 2 AND 3 AND f_score >= 2 AND m_score >= 2 THEN 'At Risk'
    WHEN r_score = 5 AND f_score = 1 THEN 'New Customers'
    WHEN r_score = 1 THEN 'Lost'
    WHEN r_score BETWEEN 2 AND 4 AND f_score = 1 THEN 'One-time Buyers'
    WHEN r_score BETWEEN 2 AND 3 AND f_score >= 2 AND m_score = 1 THEN 'Low Value'
    ELSE 'Others' END"""


def segment_of(
    r: Column,
    f: Column,
    m: Column,
    rules: Sequence[Rule] = DEFAULT_SEGMENT_RULES,
    default: str = OTHERS,
) -> Column:
    """A chained CASE expression: the first rule that holds names the segment."""
    expr = None
    for name, predicate in rules:
        cond = predicate(r, f, m)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
