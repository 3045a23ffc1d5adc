"""Reports over an identity-enrolment extract.

Names compare exactly. Shares follow the extract's long-standing definition:
the numerator sums ``ids_generated`` while the denominator counts rows whose
``ids_generated`` is exactly 1, so a share can exceed 100. Global
denominators are scalar subqueries, evaluated once and inlined as a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k, top_n_per_group


def _rows(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def enrolments_by_state(enrolments: DataFrame) -> DataFrame:
    """Rows per state, null a group: ``state, n``."""
    return _rows(enrolments, "state")


def enrolments_by_agency(enrolments: DataFrame) -> DataFrame:
    """Rows per enrolment agency: ``enrolment_agency, n``."""
    return _rows(enrolments, "enrolment_agency")


def district_gender_counts(enrolments: DataFrame) -> DataFrame:
    """``district, n_male, n_female`` for non-null districts with both genders."""
    counts = (enrolments.filter(F.col("district").isNotNull())
              .groupBy("district")
              .agg(F.count_if(F.col("gender") == "M").alias("n_male"),
                   F.count_if(F.col("gender") == "F").alias("n_female")))
    return counts.filter((F.col("n_male") > 0) & (F.col("n_female") > 0))


def distinct_pin_codes(enrolments: DataFrame) -> DataFrame:
    """``n_with_null`` (null counted as a value) and ``n_non_null`` distinct pin codes."""
    codes = enrolments.select("pin_code").distinct()
    return codes.agg(F.count(F.lit(1)).alias("n_with_null"),
                     F.count("pin_code").alias("n_non_null"))


def approx_distinct_pin_codes(enrolments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null pin codes: ``n_pin_codes``."""
    return enrolments.agg(
        F.approx_count_distinct("pin_code", rsd).cast("double").alias("n_pin_codes"))


def _share(numerator, denominator):
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def _denominator(rows: DataFrame, denominator: str):
    """Rows with exactly one id generated (``"singles"``), or all ids (``"sum"``)."""
    if denominator == "singles":
        return rows.agg(F.count_if(F.col("ids_generated") == 1)).scalar()
    if denominator == "sum":
        return rows.agg(F.sum("ids_generated")).scalar()
    raise ValueError(f"denominator must be 'singles' or 'sum', not {denominator!r}")


def state_gender_share(enrolments: DataFrame, gender: str = "M", denominator: str = "singles") -> DataFrame:
    """``state, pct`` = ids generated for ``gender`` in the state / single-id rows overall.

    ``denominator="sum"`` divides by all ids generated instead, a true percentage.
    """
    singles = _denominator(enrolments, denominator)
    sums = (enrolments.filter(F.col("gender") == gender)
            .groupBy("state").agg(F.sum("ids_generated").alias("_ids")))
    return sums.select("state", _share(F.col("_ids"), singles).alias("pct"))


def top_states_by_share(enrolments: DataFrame, k: int = 3, gender: str = "M",
                        denominator: str = "singles") -> DataFrame:
    """The ``k`` states with the highest share; ties by state, nulls last."""
    return top_k(state_gender_share(enrolments, gender, denominator),
                 [F.col("pct").desc_nulls_last(), F.col("state").asc_nulls_last()], k)


def district_share_in_top_states(enrolments: DataFrame, k: int = 3, gender: str = "F",
                                 top_gender: str = "M", denominator: str = "singles") -> DataFrame:
    """``state, district, pct`` over ``gender`` rows of the top states, one shared denominator."""
    top = top_states_by_share(enrolments, k, top_gender, denominator).select("state")
    # At most k rows, so broadcasting them is bounded.
    rows = (enrolments.filter(F.col("gender") == gender)
            .join(F.broadcast(top), "state", "left_semi"))
    singles = _denominator(rows, denominator)
    sums = rows.groupBy("state", "district").agg(F.sum("ids_generated").alias("_ids"))
    return sums.select("state", "district", _share(F.col("_ids"), singles).alias("pct"))


def top_districts_per_state(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` districts with the highest female share in each top state."""
    shares = district_share_in_top_states(enrolments)
    return top_n_per_group(shares, ["state"],
                           [F.col("pct").desc_nulls_last(), F.col("district").asc_nulls_last()], k)


def rejections_by_district(enrolments: DataFrame) -> DataFrame:
    """Rows with exactly one rejection per district and gender: ``district, gender, n``."""
    return (enrolments.filter(F.col("enrolments_rejected") == 1)
            .groupBy("district", "gender").agg(F.count(F.lit(1)).alias("n")))


def top_rejection_districts(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` districts with most single-rejection rows for each gender value."""
    return top_n_per_group(rejections_by_district(enrolments), ["gender"],
                           [F.col("n").desc(), F.col("district").asc_nulls_last()], k)


def area_totals(enrolments: DataFrame) -> DataFrame:
    """Identities generated and enrolments rejected at every level of the place hierarchy.

    Returns ``level, state, district, sub_district, generated, rejected, rejected_pct`` with
    levels ``all``, ``state``, ``district`` and ``sub_district``. Names are compared without
    outer spaces and in upper case; a null name is a place of its own. Rows are summed per
    smallest place before the subtotals are formed, so those see one row per place.
    """
    names = ["state", "district", "sub_district"]
    places = (enrolments.groupBy(*[F.upper(F.trim(F.col(c))).alias(c) for c in names])
              .agg(F.sum("ids_generated").alias("generated"), F.sum("enrolments_rejected").alias("rejected")))
    # The grouping id has one bit for every name that a subtotal leaves out.
    level = F.element_at(F.create_map(*[F.lit(x) for x in (7, "all", 3, "state", 1, "district", 0, "sub_district")]),
                         F.grouping_id().cast("int"))
    totals = places.rollup(*names).agg(level.alias("level"), F.sum("generated").alias("generated"),
                                       F.sum("rejected").alias("rejected"))
    both = F.col("generated") + F.col("rejected")
    return totals.select("level", *names, "generated", "rejected", _share(F.col("rejected"), both).alias("rejected_pct"))
