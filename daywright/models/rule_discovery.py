"""Infer holiday rules from recurring closures in manually maintained calendars.

A day matches at most four candidate rules: fixed date, nth weekday of the month, last weekday of the
month, or observed day for a weekend holiday. Counting days per candidate therefore evaluates every
possible rule in one pass, without joining days to rules or to each other. Windows over days are
partitioned by branch, and each branch has at most one row per day and candidate rule.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.dimension import branches
from daywright.dimension.rules import (
    FIXED,
    LAST_WEEKDAY,
    NTH_WEEKDAY,
    SAT_TO_FRI,
    SUN_TO_MON,
    HolidayRule,
    RuleBook,
)
from daywright.functions import dates
from daywright.functions.columns import nested_literal, div
from daywright.sources.workspace import materialize, new_run_folder

# Rules are encoded as KMMDD integers for sorting and counting: the kind's index in this tuple, the
# month, and either the day of month or the weekday and week digits. Ties go to the earlier kind.
_RULE_KINDS = (FIXED, SAT_TO_FRI, SUN_TO_MON, LAST_WEEKDAY, NTH_WEEKDAY)
_OBSERVED_KINDS = (SAT_TO_FRI, SUN_TO_MON)
_CANDIDATE_RULE_COUNT = 3 * 366 + 12 * 7 * 6


def _encode_rule_fields(
    kind: str, month: Column | int, day_code: Column | int
) -> Column | int:
    return _RULE_KINDS.index(kind) * 10_000 + month * 100 + day_code


def _encode_rule(rule: HolidayRule) -> int:
    if rule.kind not in (LAST_WEEKDAY, NTH_WEEKDAY):
        return _encode_rule_fields(rule.kind, rule.m, rule.dom)
    week = rule.nth if rule.kind == NTH_WEEKDAY else 0
    return _encode_rule_fields(rule.kind, rule.m, rule.iso_dow * 10 + week)


def _matching_rule_codes(day: Column) -> Column:
    """Return an array of the rule codes matching ``day``, with nulls for kinds that do not apply."""
    month = F.month(day)
    weekday = dates.iso_weekday(day)

    def encode_date_rule(kind: str, holiday: Column) -> Column:
        return _encode_rule_fields(kind, F.month(holiday), F.dayofmonth(holiday))

    return F.array(
        encode_date_rule(FIXED, day),
        F.when(
            weekday == dates.FRIDAY, encode_date_rule(SAT_TO_FRI, F.date_add(day, 1))
        ),
        F.when(
            weekday == dates.MONDAY, encode_date_rule(SUN_TO_MON, F.date_sub(day, 1))
        ),
        F.when(
            F.date_add(day, 7) > F.last_day(day),
            _encode_rule_fields(LAST_WEEKDAY, month, weekday * 10),
        ),
        _encode_rule_fields(
            NTH_WEEKDAY, month, weekday * 10 + div(F.dayofmonth(day) + 6, 7).cast("int")
        ),
    )


def _decode_rule(code: Column, rule_book: RuleBook) -> dict[str, Column]:
    """Decode ``code`` into rule fields. ``known_bit`` is the bit of its first match in ``rule_book``."""
    kind = F.lit(list(_RULE_KINDS))[div(code, 10_000)]
    day_code = code % 100
    is_weekday_rule = kind.isin(LAST_WEEKDAY, NTH_WEEKDAY)
    bits_by_code = {
        _encode_rule(rule): rule.rule_bit
        for rule in reversed(rule_book.rules)
        if rule.is_complete
    }
    bit_lookup = nested_literal(bits_by_code, "map<string, bigint>")
    return {
        "kind": kind,
        "m": (div(code, 100) % 100).cast("int"),
        "dom": F.when(~is_weekday_rule, day_code),
        "iso_dow": F.when(is_weekday_rule, div(day_code, 10).cast("int")),
        "nth": F.when(kind == NTH_WEEKDAY, day_code % 10),
        "known_bit": bit_lookup[code.cast("string")],
    }


def _compute_branch_evidence(
    days: DataFrame, rule_book: RuleBook, min_years: int, min_share: float
) -> DataFrame:
    """Find the rules that best explain each branch's closures and flag those it ``follows``."""
    kind = F.col("kind")
    is_known = F.isnotnull("known_bit")
    matched, hits = F.col("matched"), F.col("hits")
    branch_window = Window.partitionBy("branch_id")
    rule_window = Window.partitionBy("branch_id", "code")
    rule_fields = _decode_rule(F.col("code"), rule_book)
    closures = (
        days.withColumn("branch_days", F.count("*").over(branch_window))
        .withColumn("code", F.explode(_matching_rule_codes(F.col("CalendarDate"))))
        .dropna(subset="code")
        .withColumn("matched", F.count("*").over(rule_window))
        .withColumn("hits", F.count_if("IsHoliday").over(rule_window))
        .filter("IsHoliday")
        .withColumns(rule_fields)
    )

    # An observed day occurs only about once in seven years, so rely on its fixed rule for support.
    is_observed = kind.isin(*_OBSERVED_KINDS)
    is_consistent = hits >= matched * min_share
    is_recurring = is_consistent & (hits >= min_years)
    has_fixed_rule = F.bool_or(is_recurring & (kind == FIXED)).over(
        Window.partitionBy("branch_id", "m", "dom")
    )
    is_supported = (
        F.when(is_known, is_consistent)
        .when(is_observed, is_consistent & has_fixed_rule)
        .otherwise(is_recurring)
    )
    rank_window = Window.partitionBy("branch_id", "CalendarDate").orderBy(
        F.desc("holds"), is_known.desc(), hits.desc(), "known_bit", "code"
    )
    min_explained = F.greatest(
        F.when(is_observed, 1).otherwise(min_years), matched * min_share
    )
    unexpected_closures = F.when(is_known & F.col("holds"), 0).otherwise(
        F.col("explained")
    )
    most_common_name = F.mode(
        F.nullif(F.trim("HolidayName"), F.lit("")), deterministic=True
    )
    return (
        closures.withColumn("holds", is_supported)
        .withColumn("choice", F.row_number().over(rank_window))
        .filter(F.col("choice") == 1)
        .groupBy("branch_id", "branch_days", *rule_fields, "matched", "holds")
        .agg(F.count("*").alias("explained"), most_common_name.alias("name"))
        .withColumn("follows", F.col("holds") & (F.col("explained") >= min_explained))
        .withColumn(
            "closure_rate",
            (F.sum(unexpected_closures).over(branch_window) + 1) / F.col("branch_days"),
        )
    )


def _log_p_value_bound() -> Column:
    """Return an upper bound on the log probability that random closures match this many rule days."""
    closures = F.col("explained")
    days = F.col("matched")
    log_combinations = F.least(closures, days - closures) * F.log(days)
    return F.least(log_combinations + closures * F.log("closure_rate"), F.lit(0.0))


def _adjusted_p_value(num_tested: Column) -> Column:
    """Return the smaller of the best-branch and joint p-values, adjusted for ``num_tested`` branches."""
    branch_count = F.col("branches")
    best_log_p = F.col("least_log") + F.log(num_tested)
    joint_log_p = F.col("summed_log") + branch_count * (
        1 + F.log(num_tested / branch_count)
    )
    return F.exp(F.least(best_log_p, joint_log_p))


def discover_rules(
    branch_calendars: DataFrame,
    rule_book: RuleBook,
    min_years: int = 2,
    min_share: float = 0.8,
    max_p_value: float = 0.05,
) -> DataFrame:
    """Return one row per rule followed by at least one branch, with its evidence and ``status``.

    A branch follows a rule if it flags at least ``min_share`` of the rule's days as holidays, and the
    rule best explains at least ``min_years`` of them. ``chance`` is an adjusted p-value: the estimated
    probability that random closures would support any candidate rule as strongly.

    ``known`` rules are already in ``rule_book``, under ``known_bit``. ``new`` rules are proposed
    additions: their p-value, and for an observed day also that of its fixed rule, is at most
    ``max_p_value``. The rest are ``uncertain`` and need data from more years or branches.
    """
    evidence = _compute_branch_evidence(
        branches.current_days(branch_calendars), rule_book, min_years, min_share
    )
    evidence = materialize(
        evidence, new_run_folder(branch_calendars.sparkSession, "rule-evidence")
    )
    eligible = evidence.filter(F.col("branch_days") > 365 * (min_years - 1))
    num_tested = F.lit(eligible.select("branch_id").distinct().count())

    rule_cols = ["kind", "m", "dom", "iso_dow", "nth", "known_bit"]
    branch_count = F.col("branches")
    most_common_name = F.max_by(
        "name", F.struct(F.isnotnull("name"), branch_count, F.col("name"))
    )
    rule_stats = (
        evidence.filter("follows")
        .groupBy(*rule_cols, "name")
        .agg(
            F.count("*").alias("branches"),
            F.sum("explained").alias("explained"),
            F.min(_log_p_value_bound()).alias("least_log"),
            F.sum(_log_p_value_bound()).alias("summed_log"),
        )
        .groupBy(*rule_cols)
        .agg(
            most_common_name.alias("holiday_name"),
            F.sum("branches").alias("branches"),
            F.sum("explained").alias("explained_days"),
            F.min("least_log").alias("least_log"),
            F.sum("summed_log").alias("summed_log"),
        )
    )

    def get_fixed_rule_value(value: Column) -> Column:
        return F.max(F.when(F.col("kind") == FIXED, value)).over(
            Window.partitionBy("m", "dom")
        )

    standalone_p_value = (
        _adjusted_p_value(F.greatest(num_tested, branch_count)) * _CANDIDATE_RULE_COUNT
    )
    observed_day_p_value = F.greatest(
        F.coalesce(get_fixed_rule_value(standalone_p_value), standalone_p_value),
        _adjusted_p_value(F.greatest(get_fixed_rule_value(branch_count), branch_count))
        * len(_OBSERVED_KINDS),
    )
    p_value = F.when(
        F.col("kind").isin(*_OBSERVED_KINDS), observed_day_p_value
    ).otherwise(standalone_p_value)
    status = F.when(F.isnotnull("known_bit"), "known").when(
        F.col("chance") <= max_p_value, "new"
    )
    return (
        rule_stats.withColumn("chance", F.round(F.least(p_value, F.lit(1.0)), 6))
        .withColumn("status", status.otherwise("uncertain"))
        .drop("least_log", "summed_log")
    )
