"""Derived columns and cohort filters for eviction reporting."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.dates import in_years
from docketlake.functions.numbers import nan_as_null
from docketlake.functions.text import recode

# Maps (plaintiff represented, defendant represented) to a label. The plaintiff is the landlord.
REPRESENTATION_CLASSES = {
    (True, True): "Both parties represented",
    (False, False): "Neither party represented",
    (True, False): "Plaintiff represented",
    (False, True): "Defendant represented",
}

# Short chart labels for judgments. Courts leave the judgment blank when a case is appealed.
JUDGMENT_LABELS = {
    "not found/unserved": "unserved",
    "transfer/change of venue": "transfer",
}
MISSING_JUDGMENT_LABEL = "appealed"


class Years(NamedTuple):
    """An inclusive range of calendar years."""

    first: int
    last: int


REPORT_YEARS = Years(2017, 2022)


def classify_representation(cases: DataFrame) -> DataFrame:
    """Add a ``representation`` label for which sides had a lawyer; null if either side's status is unknown."""
    plaintiff_represented = F.col("any_plaintiff_represented")
    defendant_represented = F.col("any_defendant_represented")
    label_exprs = [
        F.when(
            (plaintiff_represented == plaintiff_flag)
            & (defendant_represented == defendant_flag),
            label,
        )
        for (plaintiff_flag, defendant_flag), label in REPRESENTATION_CLASSES.items()
    ]
    return cases.withColumn("representation", F.coalesce(*label_exprs))


def recode_judgments(cases: DataFrame) -> DataFrame:
    """Replace ``judgment`` with its chart label."""
    label = F.coalesce(
        recode(F.col("judgment"), JUDGMENT_LABELS), F.lit(MISSING_JUDGMENT_LABEL)
    )
    return cases.withColumn("judgment", label)


def enrich_cases(evictions: DataFrame) -> DataFrame:
    """Add the total amount, filing and disposition year and month, and representation, and recode the judgment."""
    principal = nan_as_null(F.col("principal_amount"))
    other = nan_as_null(F.col("other_amount"))
    derived_columns = {
        "principal_plus_other": F.coalesce(principal + other, principal, other)
    }
    for event in ("filed", "disposed"):
        derived_columns[f"year_{event}"] = F.year(f"date_{event}")
        derived_columns[f"month_{event}"] = F.lpad(
            F.month(f"date_{event}").cast("string"), 2, "0"
        )
    return recode_judgments(
        classify_representation(evictions.withColumns(derived_columns))
    )


def cohort_conditions(years: Years = REPORT_YEARS) -> dict[str, Column]:
    """Return each cohort's filter condition. Writs dated before disposition are excluded as unexplained anomalies."""
    first_year, last_year = years
    is_closed = in_years(F.col("date_disposed"), first_year, last_year)
    return {
        "filed": in_years(F.col("date_filed"), first_year),
        "disposed": in_years(F.col("date_disposed"), first_year),
        "closed": is_closed,
        "writs": is_closed & has_writ(),
    }


def has_writ() -> Column:
    """Return whether a writ of eviction was issued on or after the disposition date."""
    return F.col("days_disposition_to_writ") >= 0


def flag_cohorts(cases: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Add a non-null ``in_<cohort>`` flag for each cohort."""
    flags = {
        f"in_{name}": F.coalesce(condition, F.lit(False))
        for name, condition in cohort_conditions(years).items()
    }
    return cases.withColumns(flags)


def select_county(cases: DataFrame, county: str | None = None) -> DataFrame:
    """Filter to cases in ``county``, or to all cases with a non-null county if none is given."""
    return cases.where(
        F.col("county").isNotNull() if county is None else F.col("county") == county
    )


def select_cohort(
    cases: DataFrame,
    cohort: str,
    county: str | None = None,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Filter to the ``filed``, ``disposed``, ``closed`` or ``writs`` cohort for one county or all known counties."""
    return select_county(cases, county).where(cohort_conditions(years)[cohort])
