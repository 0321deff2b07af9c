"""Profiling jobs for exploring the crash register before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators import balancing, missing, profiling
from kerbstone.operators.imputation import Imputer
from kerbstone.operators.pruning import PruningRules, prune_columns
from kerbstone.operators.schema import (
    CATEGORICAL,
    NUMERIC,
    columns_by_role,
    existing_columns,
    require_columns,
)
from kerbstone.plans import register
from kerbstone.plans.inputs import read_labelled_crashes, read_crashes
from kerbstone.plans.register import MERGED_LABEL, STRICT_LABEL
from kerbstone.runtime import run_in_parallel, create_small_dataframe, spread, union_all
from kerbstone.sources.tables import Outputs, read_table

# Numeric columns used for histograms, and the superset used for correlations.
HISTOGRAM_COLUMNS = (
    "driver_age",
    "driver_experience_years",
    "number_of_fatalities",
    "number_of_severe_injuries",
    "number_of_minor_injuries",
    "number_of_involved_vehicles",
    "estimated_property_damage",
)
CORRELATION_COLUMNS = (
    *HISTOGRAM_COLUMNS,
    "number_of_casualties",
    "veh_year_of_service",
)

_FIGURES = "subject string, item string, figure double"


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values per column, highest percentage first."""
    return missing.missing_profile(read_crashes(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and missing-value counts, with one row each for ``crashes`` and ``scene_reports``."""
    return union_all(
        missing.missing_summary(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("crashes", "scene_reports")
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels at each cleaning stage to show which are merged or dropped.

    The stages are ``raw``, ``standard`` (spellings of PDO merged) and ``strict`` (four classes only).
    """
    stages = {
        "raw": F.col("accident_type"),
        "standard": MERGED_LABEL.expression(),
        "strict": STRICT_LABEL.expression(),
    }
    return profiling.compare_distributions(read_crashes(spark, data_dir), stages)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and balanced class weights for the strict labels.

    The product of count and weight is the same for every class.
    """
    return balancing.class_distribution(
        read_labelled_crashes(spark, data_dir, STRICT_LABEL), "severity"
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics by severity to show which numeric attributes separate the classes.

    Each row has the count, range, mean, exact median and standard deviation for one column and severity (or ``all``).
    """
    return profiling.numeric_summary(
        read_labelled_crashes(spark, data_dir), register.NUMERIC_ATTRIBUTES, "severity"
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and a histogram with 30 equal-width bins for each of ``HISTOGRAM_COLUMNS``."""
    return _compute_histograms(read_crashes(spark, data_dir))


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between ``CORRELATION_COLUMNS`` in the raw register.

    Each pair appears once and uses the rows where both values are present, so missing values in other columns
    do not reduce its sample size.
    """
    return _compute_correlations(read_crashes(spark, data_dir))


def filled_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric correlation matrix after the one-hot model's strict labelling, pruning and imputation."""
    numeric_df = read_labelled_crashes(spark, data_dir, STRICT_LABEL).selectExpr(
        *register.NUMERIC_ATTRIBUTES
    )
    pruned_df = prune_columns(
        numeric_df, PruningRules(max_missing=register.ONE_HOT_TASK.method.max_missing)
    )
    return profiling.correlation_matrix(
        Imputer.fit(pruned_df, pruned_df.columns).transform(spread(pruned_df)),
        pruned_df.columns,
    )


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and frequency rank of each place and scene condition.

    Values are not normalized, so misspellings appear as rare categories.
    """
    return profiling.categorical_profile(
        read_crashes(spark, data_dir), ["place", *register.SCENE_TEXT_COLUMNS]
    )


def severity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity distribution by hour of day. Unparseable times are assigned to hour -1."""
    return profiling.label_by_hour(
        read_labelled_crashes(spark, data_dir),
        "severity",
        register.SEVERITIES,
        "crash_time",
    )


def severity_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between scene conditions and severity to inform crash prevention.

    ``lift`` is a severity's share under a condition divided by its overall share; above 1, it is overrepresented.
    """
    return profiling.label_by_condition(
        read_labelled_crashes(spark, data_dir), "severity", register.SCENE_TEXT_COLUMNS
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians for imputation in a single pass, for when exact medians are too expensive."""
    return profiling.approx_medians(
        read_crashes(spark, data_dir), register.NUMERIC_ATTRIBUTES
    )


def approx_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality and mode of each categorical column to plan encoding and imputation."""
    crashes = read_crashes(spark, data_dir)
    return profiling.approx_category_profile(
        crashes, columns_by_role(crashes, CATEGORICAL)
    )


def crash_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw register's shape, missing-value, label, histogram and correlation reports to separate directories."""
    return publish_profile(read_crashes(spark, data_dir), Outputs(spark, output_dir))


def publish_profile(crashes: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the profile reports for a crash table and return the combined metrics read back from storage."""
    spark = outputs.spark
    require_columns(crashes, [MERGED_LABEL.source], "the label column")
    missing_stats, histograms = run_in_parallel(
        spark,
        lambda: missing.count_missing(crashes),
        lambda: _compute_histograms(crashes),
    )
    shape = [
        ("crashes", "rows", missing_stats.rows),
        ("crashes", "columns", len(missing_stats.missing)),
    ]
    missing_metrics = [
        (name, "count", count) for name, count in missing_stats.missing.items()
    ]
    missing_metrics += [
        (name, "percent", float(100 * missing_stats.share(name)))
        for name in missing_stats.missing
    ]
    labels = profiling.compare_distributions(
        crashes,
        {"raw": F.col(MERGED_LABEL.source), "standard": MERGED_LABEL.expression()},
    )
    unpivot_expr = "stack(2, string(bin_no), double(n), if(bin_no = 1, 'mean', NULL), column_mean) AS (item, figure)"
    reports = outputs.write_all(
        shape=create_small_dataframe(spark, shape, _FIGURES),
        missing=create_small_dataframe(spark, missing_metrics, _FIGURES),
        labels=labels.selectExpr(
            "stage AS subject", "label AS item", "double(n) AS figure"
        ),
        histogram=histograms.selectExpr("column_name AS subject", unpivot_expr).filter(
            "item IS NOT NULL"
        ),
        correlation=_compute_correlations(crashes).selectExpr(
            "column_a AS subject", "column_b AS item", "pearson_r AS figure"
        ),
    )
    return union_all(
        report_df.select(F.lit(name).alias("report"), "*")
        for name, report_df in reports.items()
    )


def _compute_histograms(crashes: DataFrame) -> DataFrame:
    return profiling.histograms(
        crashes, existing_columns(crashes, HISTOGRAM_COLUMNS, NUMERIC)
    )


def _compute_correlations(crashes: DataFrame) -> DataFrame:
    return profiling.correlation_pairs(
        crashes, existing_columns(crashes, CORRELATION_COLUMNS, NUMERIC)
    )
