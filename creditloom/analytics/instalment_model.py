"""Estimate microfinance instalments for accounts where the bureau does not report one.

An instalment is close to the annuity payment for the loan's terms, unless the terms are missing or
wrong, or the lender reports a whole group's payment. The model multiplies that annuity payment by a
learned correction factor: the median ratio of reported to computed instalment in the most granular
segment with enough examples. Medians make it robust to the many misreported instalments.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.analytics.bureau_quality import PAYMENTS_PER_YEAR
from creditloom.functions.finance import annuity_payment, per_month
from creditloom.functions.numbers import parse_number
from creditloom.functions.sql import null_as_false, literal, map_lookup
from creditloom.operators.accounts import NORMALISED_FREQUENCY, IS_MFI
from creditloom.operators.relational import derive_columns, join_lookup

# Level N segments loans by the first N of these columns. Each level has a minimum sample size per segment.
SEGMENT_COLUMNS = ("frequency", "reported_count", "loan_category", "institution")
MIN_EXAMPLES_BY_LEVEL = {0: 1, 2: 8, 4: 30}
SEGMENT_LEVELS = tuple(MIN_EXAMPLES_BY_LEVEL)
# Default terms for loans that do not report them.
ASSUMED_PERCENT, ASSUMED_YEARS = 24, 2
DEFAULT_PAYMENT_COUNT = 24

# Bin the log ratios so the exact median's aggregation state stays bounded regardless of segment size.
_BINS_PER_UNIT = 2_000


def examples(tradelines: DataFrame) -> DataFrame:
    """Return microfinance loans with ``known`` and ``held_out`` flags and their computed annuity payment.

    Loans with a known instalment are held out for every fifth lead.
    """
    return derive_columns(
        tradelines.filter(f"{IS_MFI} AND sanction_amount > 0"),
        known=null_as_false("installment_amount > 0"),
        held_out="known AND lead_id % 5 = 0",
        frequency=NORMALISED_FREQUENCY,
        reported_count="IF(no_of_installments >= 1, no_of_installments, NULL)",
        per_year=f"coalesce({map_lookup('frequency', PAYMENTS_PER_YEAR | {'Daily': 360})}, 12)",
        reported_rate=parse_number("interest_rate"),
        annual_rate=f"IF(reported_rate > 0 AND reported_rate < 1000, reported_rate, {ASSUMED_PERCENT})",
        rate=f"{per_month('annual_rate')} * 12 / per_year",
        payments=f"coalesce(reported_count, {ASSUMED_YEARS} * per_year)",
        computed=annuity_payment("rate", "payments", "sanction_amount"),
    )


@dataclass(frozen=True)
class InstalmentModel:
    """Lookup table of correction factors, keyed by ``level`` and segment."""

    corrections: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "InstalmentModel":
        """Fit the correction factors for all levels in one pass over examples with known instalments."""
        log_ratio_bin = (
            f"bigint(rint(ln(installment_amount / computed) * {_BINS_PER_UNIT}))"
        )
        histogram = (
            derive_columns(training_df, bin=log_ratio_bin)
            .groupBy(*SEGMENT_COLUMNS, "bin")
            .count()
        )
        medians = histogram.groupingSets(
            [SEGMENT_COLUMNS[:level] for level in SEGMENT_LEVELS], *SEGMENT_COLUMNS
        ).agg(
            F.expr(f"{len(SEGMENT_COLUMNS)} - bit_count(grouping_id()) AS level"),
            F.expr("sum(count) AS n_examples"),
            F.expr(
                f"exp(percentile(bin, 0.5, count) / {_BINS_PER_UNIT}) AS correction"
            ),
        )
        return cls(
            medians.filter(
                f"n_examples >= {map_lookup('level', MIN_EXAMPLES_BY_LEVEL)}"
            )
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.corrections.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "InstalmentModel":
        """Load a model written by :meth:`save`."""
        return cls(spark.read.parquet(path))

    def score(self, loans: DataFrame) -> DataFrame:
        """Add ``estimate``, the predicted instalment per period. The reported instalment is left unchanged."""
        global_row = self.corrections.filter("level = 0").first()
        if global_row is None:
            return derive_columns(
                loans, estimate=f"sanction_amount / {DEFAULT_PAYMENT_COUNT}"
            )
        correction_expr = literal(global_row.correction)
        for level in SEGMENT_LEVELS[1:]:
            join_keys = SEGMENT_COLUMNS[:level]
            correction_col = f"correction_{level}"
            level_corrections = self.corrections.filter(f"level = {level}")
            level_corrections = level_corrections.selectExpr(
                *join_keys, f"correction AS {correction_col}"
            )
            loans = join_lookup(
                loans, level_corrections, join_keys, nulls_match=join_keys
            )
            correction_expr = f"coalesce({correction_col}, {correction_expr})"
        return derive_columns(loans, estimate=f"computed * {correction_expr}")


def median_relative_error(scored_df: DataFrame) -> float | None:
    """Return the median absolute error of ``estimate`` relative to the reported instalment, or None if empty."""
    relative_error = "abs(estimate - installment_amount) / installment_amount"
    return scored_df.selectExpr(f"percentile_approx({relative_error}, 0.5)").first()[0]
