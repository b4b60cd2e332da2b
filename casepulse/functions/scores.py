"""NPS score classes, report months and the NPS value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score bands of the Net Promoter Score: promoters answer 9 or 10, detractors 0 to 6,
# passives 7 or 8. Anything else (NULL, negative, above 10) counts only in the total.
PROMOTER_MIN, PROMOTER_MAX = 9, 10
DETRACTOR_MIN, DETRACTOR_MAX = 0, 6
SCORE_MIN, SCORE_MAX = 0, 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_promoter(score="nps_score") -> Column:
    """1 for a promoter score, else 0 (NULL gives 0)."""
    return F.when(_col(score).between(PROMOTER_MIN, PROMOTER_MAX), 1).otherwise(0)


def is_detractor(score="nps_score") -> Column:
    """1 for a detractor score, else 0 (NULL gives 0)."""
    return F.when(_col(score).between(DETRACTOR_MIN, DETRACTOR_MAX), 1).otherwise(0)


def is_valid_score(score="nps_score") -> Column:
    """True for a score on the 0-10 scale, False otherwise (NULL included)."""
    return F.coalesce(_col(score).between(SCORE_MIN, SCORE_MAX), F.lit(False))


def score_class(score="nps_score") -> Column:
    """'promoter', 'passive' or 'detractor'; NULL for a score outside 0-10."""
    s = _col(score)
    return (F.when(s.between(PROMOTER_MIN, PROMOTER_MAX), "promoter")
            .when(s.between(7, 8), "passive")
            .when(s.between(DETRACTOR_MIN, DETRACTOR_MAX), "detractor"))


def month_of(ts) -> Column:
    """First day of the (session time zone, UTC in jobs) month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def nps_value(promoters="promoters", detractors="detractors", total="surveys") -> Column:
    """Promoter share minus detractor share, in points: 100 * (p - d) / n, unrounded.

    Counts are summed as integers and divided once, so the result is exact to the double.
    An empty group gives NULL rather than an error.
    """
    diff = ((_col(promoters) - _col(detractors)) * 100).cast("double")
    return F.try_divide(diff, _col(total).cast("double"))
