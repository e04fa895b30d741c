"""Jobs over the screening table: profile, quality, cleaning, targets and clinical KPIs.

Each job takes a SparkSession and the folder holding the stored tables, reads what it
needs and returns the result DataFrame (lazy unless the job must decide a schema first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesense.operators import clean as C
from tablesense.operators import kpi as K
from tablesense.operators import profile as P
from tablesense.operators import quality as Q
from tablesense.operators import targets as T
from tablesense.sources.tables import current_screenings as _current
from tablesense.sources.tables import materialized, read_table


def screenings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The screening table as stored."""
    return read_table(spark, base_dir, "screenings")


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current screening table: latest version of every record."""
    return _current(screenings(spark, base_dir))


def coerced(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored screening table after type coercion."""
    return C.coerce_types(screenings(spark, base_dir))[0]


def coerced_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current screening table after type coercion (materialised once; several actions read it)."""
    return C.coerce_types(materialized(current(spark, base_dir)))[0]


# --- profile ---------------------------------------------------------------------------

def current_screenings(spark, base_dir):
    """Latest version of every record (one row per record_id)."""
    return current(spark, base_dir)


def table_shape(spark, base_dir):
    """Rows and columns of the screening table as stored."""
    return P.table_shape(screenings(spark, base_dir))


def column_profile(spark, base_dir):
    """One row per column: nulls, exact distinct values, numeric moments and flags."""
    return P.column_profile(screenings(spark, base_dir))


def approx_column_profile(spark, base_dir):
    """Column profile with sketch-based distinct estimates, for very large tables."""
    return P.approx_column_profile(screenings(spark, base_dir))


def top_values(spark, base_dir):
    """The three most frequent values of every text column, ties by value in byte order."""
    return P.top_values(screenings(spark, base_dir), 3)


def missing_summary(spark, base_dir):
    """Total missing cells (NaN included), total cells and the overall missing rate."""
    return P.missing_summary(screenings(spark, base_dir))


def table_size_estimate(spark, base_dir):
    """Estimated in-memory size: text bytes plus fixed widths, in megabytes."""
    return P.table_size_estimate(screenings(spark, base_dir))


def ml_readiness(spark, base_dir):
    """Readiness score for machine learning with status and data-set health class."""
    return P.ml_readiness(screenings(spark, base_dir))


def describe_numeric(spark, base_dir):
    """Count, mean, std, min, exact quartiles and max of every numeric column."""
    return P.describe_numeric(screenings(spark, base_dir))


def describe_text(spark, base_dir):
    """Count, distinct values, most frequent value and its frequency of every text column."""
    return P.describe_text(screenings(spark, base_dir))


def head_preview(spark, base_dir):
    """The first five rows in record order."""
    return P.head_preview(screenings(spark, base_dir))


def missing_rank_top15(spark, base_dir):
    """Columns ranked by missing percentage, the top fifteen (chart data)."""
    return P.missing_rank(screenings(spark, base_dir), 15)


def correlation_matrix(spark, base_dir):
    """Pearson correlation of every ordered pair of numeric columns (heat-map data)."""
    return P.correlation_matrix(screenings(spark, base_dir))


def histogram_bins(spark, base_dir):
    """Thirty equal-width bins of each biomarker column, empty bins included (chart data)."""
    return P.histogram_bins(screenings(spark, base_dir), 30)


def threshold_overlay(spark, base_dir):
    """Values above each clinical reference threshold, per matching column (chart overlay)."""
    return P.threshold_overlay(coerced(spark, base_dir))


# --- quality ---------------------------------------------------------------------------

def _stats(df):
    return P.column_stats(df)


def issue_missing_values(spark, base_dir):
    """Columns with missing values, with count, share and severity."""
    return Q.missing_values(_stats(screenings(spark, base_dir))).drop("ordinal")


def issue_constant_columns(spark, base_dir):
    """Columns with a single value when null counts as a value."""
    return Q.constant_columns_with_nulls(_stats(screenings(spark, base_dir))).drop("ordinal")


def issue_duplicate_rows(spark, base_dir):
    """Exact duplicate rows, their share and severity; no row when there are none."""
    return Q.duplicate_rows(screenings(spark, base_dir))


def iqr_outliers(spark, base_dir):
    """Numeric columns with values beyond 1.5 interquartile ranges, zero-spread columns skipped."""
    return Q.iqr_outliers(screenings(spark, base_dir)).drop("ordinal")


def approx_iqr_outliers(spark, base_dir):
    """IQR outliers with approximate quartiles (bounded rank error), for very large tables."""
    return Q.iqr_outliers(screenings(spark, base_dir), approx=True).drop("ordinal")


def outlier_counts(spark, base_dir):
    """IQR outlier counts of every numeric column, zero-spread columns included."""
    return Q.iqr_outliers(screenings(spark, base_dir), skip_zero_iqr=False).select("column_name", "outliers")


def issue_high_cardinality(spark, base_dir):
    """Text columns whose distinct values are many and a large share of rows."""
    return Q.high_cardinality(_stats(screenings(spark, base_dir))).drop("ordinal")


def issue_numeric_as_text(spark, base_dir):
    """Text columns whose first fifty values in record order are mostly numbers."""
    return Q.numeric_as_text(screenings(spark, base_dir)).drop("ordinal")


def issue_list(spark, base_dir):
    """All data-quality findings in one numbered list, or a single status row."""
    return Q.issue_list(screenings(spark, base_dir))


def issues_by_chunk(spark, base_dir, chunk_rows: int = 100_000):
    """The issue list per consecutive chunk of ``chunk_rows`` rows in record order."""
    from tablesense.functions.ordering import row_positions
    from tablesense.session import stored

    df = screenings(spark, base_dir)
    pos = row_positions(df, [], ["record_id", "ingest_ts"], name="_pos")
    chunked = pos.withColumn("chunk_id", F.floor(F.col("_pos") / F.lit(chunk_rows)).cast("int")).drop("_pos")
    return Q.issue_list(stored(chunked, "chunks"), by=["chunk_id"])   # every check reads it


def issues_clean(spark, base_dir):
    """Issues of the screening table after cleaning beside those before, with what became of each."""
    filled = C.fill_unknown(C.autofix(coerced(spark, base_dir)).cleaned)
    return Q.resolved_issues(Q.issue_list(screenings(spark, base_dir)), Q.issue_list(filled))


def quality_score(spark, base_dir):
    """Clinical data-quality score with risk level and four risk flags."""
    return Q.quality_score(screenings(spark, base_dir))


def data_health(spark, base_dir):
    """Missing rate, duplicate rate, completeness, constant columns and a risk flag."""
    return Q.data_health(screenings(spark, base_dir)).drop("rows")


def quality_by_site(spark, base_dir):
    """Data-health figures per site, with the site name (null for unknown sites)."""
    h = Q.data_health(screenings(spark, base_dir), by=["site_id"])
    sites = read_table(spark, base_dir, "sites").select("site_id", "site_name")
    return h.join(sites, "site_id", "left").select(
        "site_id", "site_name", "rows", "missing_rate", "duplicate_rate", "completeness", "duplicate_rows", "at_risk")


# --- typing and cleaning ---------------------------------------------------------------

def type_coercion(spark, base_dir):
    """Date-named text columns to timestamps and mostly-numeric text to numbers."""
    return coerced(spark, base_dir)


def type_coercion_report(spark, base_dir):
    """Which text columns the coercion changed, to what type, with parsed counts."""
    return C.coerce_types(screenings(spark, base_dir))[1]


def autofix_log(spark, base_dir, out_dir: str | None = None):
    """The action log of automatic cleaning: imputations, drops and duplicate removal. The
    cleaned table is written under ``out_dir`` (else a new folder in the checkpoint directory),
    if any column is left, and its final shape is logged."""
    from tablesense import sinks
    from tablesense.session import scratch_path

    result = C.autofix(coerced(spark, base_dir))
    if result.cleaned.columns:
        sinks.write_parquet(result.cleaned, out_dir or scratch_path(spark, "autofix-cleaned"))
    return result.log


def dedup_exact_rows(spark, base_dir):
    """Each distinct row of the screening table once."""
    return screenings(spark, base_dir).dropDuplicates()


def fill_unknown(spark, base_dir):
    """Every missing value filled: numbers with their mean, text with 'Unknown'."""
    return C.fill_unknown(coerced(spark, base_dir))


def drop_null_target(spark, base_dir):
    """Rows with a diabetes label present, the classifier's training input."""
    return C.drop_null_target(screenings(spark, base_dir), "diabetes_status").select(
        "record_id", "ingest_ts", "diabetes_status")


def clean_note_text(spark, base_dir):
    """Clinic notes lower-cased with only letters a-z and white space kept."""
    return C.clean_note_text(screenings(spark, base_dir)).select("record_id", "ingest_ts", "clean_note")


def ascii_only_notes(spark, base_dir):
    """Clinic notes without characters above U+007F, for printed reports."""
    return C.ascii_only_text(screenings(spark, base_dir)).select("record_id", "ingest_ts", "ascii_note")


# --- targets ---------------------------------------------------------------------------

def detect_classification_targets(spark, base_dir):
    """Columns holding a diabetes label, by name or by their values."""
    return T.detect_classification_targets(screenings(spark, base_dir))


def select_targets(spark, base_dir):
    """Up to three numeric and three text columns to predict."""
    return T.select_targets(coerced(spark, base_dir))


# --- clinical KPIs ---------------------------------------------------------------------

def kpi_feature_stats(spark, base_dir):
    """Per clinical column: moments, a variability flag and the share beyond two std."""
    return K.kpi_feature_stats(coerced(spark, base_dir))


def global_kpis(spark, base_dir):
    """Average glucose, BMI and age and the shares above glucose and BMI thresholds."""
    return K.global_kpis(coerced(spark, base_dir)).drop("visits")


def population_risk_score(spark, base_dir):
    """Population diabetes risk score (capped at 100) with its level."""
    return K.population_risk_score(coerced(spark, base_dir)).select("risk_score", "risk_level")


def weighted_clinical_risk(spark, base_dir):
    """Weighted risk from high glucose, obesity and age over 50, with a level."""
    return K.weighted_clinical_risk(coerced(spark, base_dir))


def insight_counts(spark, base_dir):
    """Counts of values above the clinical insight thresholds per column and rule."""
    return K.insight_counts(screenings(spark, base_dir)).select("column_name", "rule", "threshold", "count")


def variability_insights(spark, base_dir):
    """Numeric columns whose standard deviation exceeds half their mean."""
    return K.variability_insights(screenings(spark, base_dir)).select("column_name", "cv")


def joint_risk_count(spark, base_dir):
    """Rows with glucose above 140 and BMI above 30."""
    return K.joint_risk_count(screenings(spark, base_dir))


def insight_report(spark, base_dir):
    """The numbered clinical insight list, with a low-anomaly note when it is short."""
    return K.insight_report(screenings(spark, base_dir))


def kpis_by_site(spark, base_dir):
    """Clinical KPIs and population risk per screening site, with site attributes."""
    return K.kpis_by_site(coerced_current(spark, base_dir), read_table(spark, base_dir, "sites"))


def kpis_by_triage(spark, base_dir):
    """Clinical KPIs and population risk per triage class, whatever its spelling."""
    return K.kpis_by_triage(coerced_current(spark, base_dir))


def patient_trends(spark, base_dir):
    """How glucose and BMI of every returning patient changed between visits."""
    from tablesense.operators.patients import patient_trends as trends

    return trends(C.coerce_types(_stored_current(spark, base_dir, "glucose", "bmi"))[0])


def patient_register(spark, base_dir, out_dir: str | None = None):
    """The latest known measures, diagnosis and exceeded thresholds of every patient, also written
    under ``out_dir`` (else a new folder in the checkpoint directory)."""
    from tablesense.operators.patients import patient_register as register

    visits = _stored_current(spark, base_dir, "glucose", "bmi", "bloodpressure", "age", "insulin", "diabetes_status")
    return _written(register(C.coerce_types(visits)[0]), out_dir, "patient-register")


def visit_inconsistencies(spark, base_dir, out_dir: str | None = None):
    """Visits that contradict the table of sites, their own arrival or another diagnosis, also written
    under ``out_dir`` (else a new folder in the checkpoint directory)."""
    from tablesense.operators.patients import visit_inconsistencies as contradicting

    visits = C.coerce_types(_stored_current(spark, base_dir, "site_id", "diabetes_status"))[0]
    return _written(contradicting(visits, read_table(spark, base_dir, "sites")), out_dir, "visit-inconsistencies")


def _written(df, out_dir, name):
    """Replaces the table stored under ``out_dir`` and returns it as read back."""
    from tablesense import sinks
    from tablesense.session import scratch_path

    path = out_dir or scratch_path(df.sparkSession, name)
    sinks.replace_table(df, path)
    return sinks.read_current(df.sparkSession, path)


def _stored_current(spark, base_dir, *columns):
    """The given columns of the current table, and those that tell visits apart, stored once."""
    from tablesense.session import stored

    rows = screenings(spark, base_dir).select("record_id", "patient_id", "visit_date", "ingest_ts", *columns)
    return stored(_current(rows), "visits")


def kpis_by_region_month(spark, base_dir):
    """Population risk KPIs per region and visit month."""
    return K.kpis_by_region_month(coerced_current(spark, base_dir), read_table(spark, base_dir, "sites"))


# --- record labels ---------------------------------------------------------------------

def hash_split(spark, base_dir):
    """Training or hold-out set of every current record, by an md5 hash of its id."""
    from tablesense.operators.records import hash_split as split

    return split(current(spark, base_dir))


def performance_labels(spark, base_dir):
    """Glucose of every current record labelled against the population mean."""
    from tablesense.operators.records import performance_labels as labels

    return labels(current(spark, base_dir))


def advice_vs_mean(spark, base_dir):
    """Advice for every numeric value of every current record, against that column's mean."""
    from tablesense.operators.records import advice_vs_mean as advice

    return advice(current(spark, base_dir))
