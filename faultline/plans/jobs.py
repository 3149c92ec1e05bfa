"""Named jobs over a folder of domain tables.

Each job takes a Spark session and the folder holding ``telemetry``, ``fault_dataset``,
``raw_lines``, ``csv_lines`` and ``fault_catalog`` (``<folder>/<name>.parquet``) and returns a
DataFrame. Jobs that write put their output under ``faultline.output.dir`` or, when that is
unset, under the shared checkpoint directory.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import active, checks, classifier, drift, faults, features, fleet, gaps, profile, regimes, scaling, series, shifts, split, threshold, versions
from faultline.operators.forest import IsolationForest, complete_rows, fit_forest
from faultline.operators.scaling import Scaler
from faultline.operators.spacing import accept_spaced
from faultline.plans import labelled
from faultline.plans.refresh import LabelledStore
from faultline.plans.tables import current, load, output_folder
from faultline.schema import (
    ENTITY,
    FEATURES,
    FEED_COLUMNS,
    LABELLED_COLUMNS,
    MEASURED,
    ORDER,
    SENSORS,
    TELEMETRY_COLUMNS,
)
from faultline.session import reliable_checkpoint
from faultline.sources import csv_export, inferred_csv, whitespace
from faultline.sources.keyed_table import KeyedTable
from faultline.functions.values import utc_day

log = logging.getLogger("faultline.jobs")

TEST_SIZE = 0.2


class InputError(RuntimeError):
    """Input that a strict job refuses: it fails without writing."""


def _fd(spark, folder):
    return load(spark, folder, "fault_dataset")


def _catalog(spark, folder):
    return load(spark, folder, "fault_catalog")


# Version resolution -------------------------------------------------------------------------


def current_telemetry_job(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder)


def check_unique_cycles_job(spark: SparkSession, folder: str) -> DataFrame:
    return versions.check_unique_cycles(load(spark, folder, "telemetry"))


def upsert_telemetry_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a keyed table one receipt day (UTC) at a time; read it back."""
    feed = load(spark, folder, "telemetry").select(*FEED_COLUMNS)
    table = KeyedTable(spark, output_folder(spark, "telemetry_upserts"), (ENTITY, ORDER), ("received_at",))
    table.merge_batches(feed.withColumn("__day", F.date_format(utc_day("received_at"), "yyyyMMdd")), "__day")
    return table.read(FEED_COLUMNS)


# Series ---------------------------------------------------------------------------------------


def seeded_draws_job(spark: SparkSession, folder: str) -> DataFrame:
    from faultline.functions.draws import unit_draw

    per = current(spark, folder).groupBy(ENTITY).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    n = F.col("n")

    def onset(name):
        return F.floor(n * unit_draw(f"{name}.onset", ENTITY)).cast("bigint")

    return per.select(
        ENTITY,
        "n",
        unit_draw("split", ENTITY).alias("split_draw"),
        onset("gradual_drift").alias("drift_onset"),
        (F.lit(0.001) + F.lit(0.002) * unit_draw("gradual_drift.rate", ENTITY)).alias("drift_rate"),
        onset("bias_shift").alias("bias_onset"),
        (F.lit(0.01) + F.lit(0.01) * unit_draw("bias_shift.pct", ENTITY)).alias("bias_pct"),
        onset("coupled_fault").alias("coupled_onset"),
        (F.lit(0.001) + F.lit(0.0015) * unit_draw("coupled_fault.rate", ENTITY)).alias("coupled_rate"),
    )


def series_position_job(spark, folder):
    return series.series_position(current(spark, folder))


def linear_ramp_job(spark, folder):
    return series.noise_envelope(current(spark, folder))


def center_within_entity_job(spark, folder):
    return series.center_within_entity(current(spark, folder))


def entity_stats_job(spark, folder):
    return series.entity_stats(current(spark, folder))


def engine_series_lengths_job(spark, folder):
    return series.engine_series_lengths(current(spark, folder))


def cycle_gap_report_job(spark, folder):
    return series.cycle_gaps(current(spark, folder))


def sample_per_entity_job(spark, folder):
    from faultline.functions.draws import unit_draw
    from faultline.operators.sampling import smallest_k

    pos = series.with_position(current(spark, folder).select(ENTITY, ORDER))
    pool = pos.withColumn("__pick", unit_draw("spike.pick", ENTITY, "position"))
    k = F.greatest(F.lit(1), F.floor(F.lit(0.05) * F.col("n")))
    return smallest_k(pool, [ENTITY], "__pick", "position", k, F.col("n")).select(ENTITY, ORDER, "position")


def band_exceedance_job(spark, folder):
    return profile.band_exceedance(current(spark, folder))


def clip_to_band_job(spark, folder):
    return faults.clip_columns_to_band(current(spark, folder))


# Faults ---------------------------------------------------------------------------------------


def _telemetry26(spark, folder):
    """Current telemetry's 26 columns, checkpointed: every fault and model job reads it in
    several branches (positions, statistics, rows)."""
    return current(spark, folder, shared=True).select(*TELEMETRY_COLUMNS)


def gradual_drift_job(spark, folder):
    return faults.gradual_drift(_telemetry26(spark, folder))


def bias_shift_job(spark, folder):
    return faults.bias_shift(_telemetry26(spark, folder))


def noise_increase_job(spark, folder):
    return faults.noise_increase(_telemetry26(spark, folder))


def intermittent_spike_job(spark, folder):
    return faults.intermittent_spike(_telemetry26(spark, folder))


def coupled_fault_job(spark, folder):
    return faults.coupled_fault(_telemetry26(spark, folder))


def apply_fault_job(spark, folder, label: int = 4):
    return faults.apply_fault(_telemetry26(spark, folder), _catalog(spark, folder), label)


def tag_class_job(spark, folder, label: int = 0):
    return faults.tag_class(_telemetry26(spark, folder), _catalog(spark, folder), label)


def union_classes_job(spark, folder):
    return faults.union_classes(_telemetry26(spark, folder), _catalog(spark, folder))


def drift_shift_per_engine_job(spark, folder):
    """Per engine: rows, drift onset, changed sensor_2 readings, mean and largest shift."""
    from faultline.functions.draws import unit_draw
    from faultline.operators.joins import join_on

    base = _telemetry26(spark, folder)
    drifted = faults.gradual_drift(base).select(ENTITY, ORDER, F.col("sensor_2").alias("__d"))
    pair = join_on(base.select(ENTITY, ORDER, "sensor_2"), drifted, [ENTITY, ORDER])
    ok = F.col("sensor_2").isNotNull() & ~F.isnan("sensor_2") & F.col("__d").isNotNull() & ~F.isnan("__d")
    delta = F.when(ok, F.col("__d") - F.col("sensor_2"))
    g = pair.groupBy(ENTITY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(F.when(ok & (F.col("__d") != F.col("sensor_2")), 1)).cast("bigint").alias("changed_rows"),
        F.avg(delta).alias("mean_shift"),
        F.max(F.abs(delta)).alias("max_abs_shift"),
    )
    onset = F.floor(F.col("n_rows") * unit_draw("gradual_drift.onset", ENTITY)).cast("bigint")
    return g.select(ENTITY, "n_rows", onset.alias("onset"), "changed_rows", "mean_shift", "max_abs_shift")


def fault_effect_summary_job(spark, folder):
    """Per faulty label and target sensor: pairs with the healthy copy and their deltas."""
    fd = versions.distinct_rows(_fd(spark, folder))
    cat = _catalog(spark, folder).where(F.col("fault_label") > 0).select("fault_label", "target_sensors").collect()
    return faults.fault_effects(fd, [(r["fault_label"], list(r["target_sensors"])) for r in cat])


def apply_custom_fault_job(spark, folder):
    """A user-style pandas fault: a stuck sensor_15 from the middle of each series on."""
    return faults.apply_custom_fault(_telemetry26(spark, folder), stick_from_middle, 6, "stuck_sensor", ("sensor_15",))


def stick_from_middle(pdf):
    """From the middle of the series on, sensor_15 reads the engine's mean."""
    late = pdf["position"] >= pdf["n"] // 2
    return pdf.assign(sensor_15=pdf["sensor_15"].mask(late, pdf["mean_sensor_15"])), "sensor_15"


# Split ----------------------------------------------------------------------------------------


def _sides(spark, folder):
    return split.group_split(_fd(spark, folder), TEST_SIZE)


def _split_rows(spark, folder):
    fd = _fd(spark, folder)
    return split.assign_split(fd, split.group_split(fd, TEST_SIZE))


def distinct_entities_job(spark, folder):
    return split.distinct_entities(_fd(spark, folder))


def shuffle_entities_job(spark, folder):
    return split.shuffle_entities(_fd(spark, folder))


def group_split_job(spark, folder):
    return _sides(spark, folder)


def split_summary_job(spark, folder):
    return split.split_summary(_split_rows(spark, folder))


def inspect_split_job(spark, folder):
    return profile.inspect_split(_fd(spark, folder), _split_rows(spark, folder))


def class_balance_per_split_job(spark, folder):
    return profile.class_balance_per_split(_split_rows(spark, folder))


def check_split_disjoint_job(spark, folder):
    return checks.check_split_disjoint(_fd(spark, folder), _split_rows(spark, folder))


def filter_by_keys_job(spark, folder):
    test = _sides(spark, folder).where(F.col("split") == "test")
    return split.filter_by_keys(current(spark, folder), test)


def split_dataset_job(spark, folder):
    """Split by engine and write both sides as header CSV folders ``split=train`` and
    ``split=test``, each ordered by engine then cycle; returns the rows read back.

    One job writes both sides: rows are range-partitioned on (side, engine, cycle), so every
    output file is sorted and the files of a side follow each other in order.
    """
    from faultline.schema import LABELLED_SCHEMA

    rows = _split_rows(spark, folder)
    out = output_folder(spark, "split")
    ordered = rows.select(*LABELLED_COLUMNS, "split").orderBy("split", F.col(ENTITY).asc_nulls_last(), ORDER)
    ordered.write.mode("overwrite").partitionBy("split").options(**csv_export.KEEP_SPACES).option("header", "true").csv(out)
    split.log_split_summary(split.split_summary(rows))
    return csv_export.read_csv(spark, out, LABELLED_SCHEMA)


# Profiles and checks --------------------------------------------------------------------------


def sort_series_job(spark, folder):
    return profile.sort_series(_fd(spark, folder))


def head_rows_job(spark, folder, n: int = 5):
    return profile.head_rows(_fd(spark, folder), n)


def class_counts_job(spark, folder):
    return profile.class_counts(_fd(spark, folder))


def table_shape_job(spark, folder):
    return profile.table_shape({t: load(spark, folder, t) for t in ("telemetry", "fault_dataset", "raw_lines", "csv_lines", "fault_catalog")})


def null_counts_job(spark, folder):
    return profile.null_counts(_fd(spark, folder))


def column_profile_job(spark, folder):
    return profile.column_profile(_fd(spark, folder))


def cohort_median_job(spark, folder):
    return profile.cohort_median(_fd(spark, folder))


def approx_cohort_median_job(spark, folder):
    return profile.approx_cohort_median(_fd(spark, folder))


def box_stats_job(spark, folder):
    return profile.box_stats(_fd(spark, folder), _catalog(spark, folder))


def approx_box_stats_job(spark, folder):
    return profile.approx_box_stats(_fd(spark, folder), _catalog(spark, folder))


def score_histogram_job(spark, folder):
    return profile.score_histogram(versions.distinct_rows(_fd(spark, folder)))


def flag_rate_by_class_job(spark, folder):
    return profile.flag_rate_by_class(versions.distinct_rows(_fd(spark, folder)))


def top_anomalous_engines_job(spark, folder):
    return profile.top_anomalous_engines(versions.distinct_rows(_fd(spark, folder)))


def score_auc_by_fault_job(spark, folder):
    return profile.score_auc_by_fault(versions.distinct_rows(_fd(spark, folder)))


def filter_cohort_job(spark, folder, cohort: str = "faulty"):
    fd = _fd(spark, folder)
    cond = F.col("fault_label") == 0 if cohort == "healthy" else F.col("fault_label") > 0
    return fd.where(cond)


def check_class_balance_job(spark, folder):
    labels = [r["fault_label"] for r in _catalog(spark, folder).select("fault_label").collect()]
    return checks.check_class_balance(_fd(spark, folder), labels)


def check_no_missing_job(spark, folder):
    return checks.check_no_missing(_fd(spark, folder))


def check_healthy_integrity_job(spark, folder):
    return checks.check_healthy_integrity(_fd(spark, folder), current(spark, folder))


def check_score_separation_job(spark, folder):
    return checks.check_score_separation(_fd(spark, folder))


def check_label_catalog_job(spark, folder):
    return checks.check_label_catalog(_fd(spark, folder), _catalog(spark, folder))


def find_duplicate_rows_job(spark, folder):
    return checks.find_duplicate_rows(_fd(spark, folder))


def late_arrival_report_job(spark, folder):
    return profile.late_arrival_report(load(spark, folder, "telemetry"))


def approx_distinct_engines_job(spark, folder):
    return profile.approx_distinct_engines(load(spark, folder, "telemetry"))


def approx_sensor_quantiles_job(spark, folder):
    return profile.approx_sensor_quantiles(current(spark, folder))


def profile_fault_dataset_job(spark, folder):
    """The exploration notebook's profile as one long report: section, item and value."""
    fd = _fd(spark, folder)
    cat = _catalog(spark, folder)
    shape = fd.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("shape").alias("section"), F.lit("rows").alias("item"), F.col("rows").cast("string").alias("value")
    ).unionByName(
        spark.range(1).select(F.lit("shape").alias("section"), F.lit("columns").alias("item"), F.lit(str(len(fd.columns))).alias("value"))
    )
    counts = profile.class_counts(fd).select(
        F.lit("class_counts").alias("section"), F.col("fault_label").cast("string").alias("item"), F.col("rows").cast("string").alias("value")
    )
    box = profile.box_stats(fd, cat).select(
        F.lit("box_stats").alias("section"),
        F.col("fault_label").cast("string").alias("item"),
        F.to_json(F.struct("fault_type", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")).alias("value"),
    )
    nulls = profile.null_counts(fd).select(
        F.lit("null_counts").alias("section"), F.col("column").alias("item"), F.col("missing").cast("string").alias("value")
    )
    info = profile.column_profile(fd).select(
        F.lit("column_info").alias("section"),
        F.col("column").alias("item"),
        F.to_json(F.struct("position", "type", "non_missing")).alias("value"),
    )
    head = profile.head_rows(fd, 5).select(
        F.lit("head").alias("section"),
        F.concat_ws("/", F.col(ENTITY).cast("string"), F.col(ORDER).cast("string"), F.col("fault_label").cast("string")).alias("item"),
        F.to_json(F.struct(*fd.columns)).alias("value"),
    )
    return shape.unionByName(head).unionByName(counts).unionByName(box).unionByName(nulls).unionByName(info)


def clean_fault_dataset_job(spark, folder):
    """Drop exact repeats, normalise class names, quarantine rows that contradict the catalogue."""
    good, bad = checks.split_by_catalog(_fd(spark, folder), _catalog(spark, folder))
    out = output_folder(spark, "clean_fault_dataset")
    good.write.mode("overwrite").parquet(f"{out}/clean")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean").select(*LABELLED_COLUMNS)


# Model ----------------------------------------------------------------------------------------


def select_features_job(spark, folder):
    return scaling.select_features(current(spark, folder))


def fit_scaler_job(spark, folder):
    return scaling.fit_scaler(current(spark, folder))


def constant_features_job(spark, folder):
    return scaling.constant_features(current(spark, folder))


def standardize_job(spark, folder):
    scaler = Scaler.fit(current(spark, folder))
    fd = versions.distinct_rows(_fd(spark, folder))
    return scaler.transform(fd).select("fault_label", ENTITY, ORDER, *FEATURES)


def _telemetry_models(spark, folder):
    base = _telemetry26(spark, folder)
    return base, labelled.fit_models(spark, base)


def fit_isolation_forest_job(spark, folder):
    """Fit the forest on standardised current telemetry, save it, and return its node table."""
    _, (scaler, model) = _telemetry_models(spark, folder)
    path = output_folder(spark, "isolation_forest")
    model.save(spark, path)
    return spark.read.parquet(path)


def score_anomalies_job(spark, folder):
    base, (scaler, model) = _telemetry_models(spark, folder)
    return labelled.score(spark, base, scaler, model).select(ENTITY, ORDER, "anomaly_score")


def fit_on_train_score_all_job(spark, folder):
    """Scaler and forest from healthy rows of train engines only; every labelled row scored."""
    fd = versions.distinct_rows(_fd(spark, folder))
    rows = reliable_checkpoint(split.assign_split(fd, split.group_split(_fd(spark, folder), TEST_SIZE)))
    train = complete_rows(rows.where((F.col("split") == "train") & (F.col("fault_label") == 0)))
    scaler = Scaler.fit(train)
    model = fit_forest(scaler.transform(train), FEATURES)
    scored = labelled.score(spark, rows.drop("anomaly_score"), scaler, model)
    return scored.select("fault_label", ENTITY, ORDER, "split", "anomaly_score")


def debounce_alerts_job(spark, folder):
    """Alerts from positive scores, each at least ten rows after the last kept alert ended."""
    fd = versions.distinct_rows(_fd(spark, folder))
    keys = ["fault_label", ENTITY]
    pos = series.with_position(fd.select(*keys, ORDER, "anomaly_score"), entity=keys)
    cands = pos.where(F.col("anomaly_score") > 0).select(
        *keys, ORDER, F.col("position").alias("start"), F.least(F.col("position") + 3, F.col("n")).alias("end")
    )
    acc = accept_spaced(cands, keys, "start", "end", payload=[ORDER], gap=10, max_span=3)
    return acc.select(
        F.col("fault_label").cast("int").alias("fault_label"),
        ENTITY,
        ORDER,
        F.col("start").cast("bigint").alias("position"),
        (F.col("end") - 1).cast("bigint").alias("end_position"),
    )


def saved_model(spark, folder):
    """The scaler and the forest stored with the tables."""
    scaler = Scaler.from_stats(load(spark, folder, "saved_scaler"))
    return scaler, IsolationForest.from_named_nodes(load(spark, folder, "saved_forest"), scaler.features)


def fleet_health_report_job(spark, folder):
    """Per engine, its latest scores by the saved model against its earlier ones."""
    scored = labelled.score(spark, current(spark, folder), *saved_model(spark, folder))
    return fleet.fleet_health(reliable_checkpoint(scored.select(ENTITY, ORDER, MEASURED, "anomaly_score")))


def detect_feature_drift_job(spark, folder):
    return drift.feature_drift(current(spark, folder, shared=True))


def tune_alert_threshold_job(spark, folder):
    """The threshold learned from train engines, and the share of each class it flags on both sides."""
    rows = versions.distinct_rows(_fd(spark, folder)).where(F.col("anomaly_score").isNotNull() & ~F.isnan("anomaly_score"))
    sided = split.assign_split(rows, _sides(spark, folder)).select("split", "fault_label", "anomaly_score")
    return threshold.tune_threshold(reliable_checkpoint(sided))


def train_fault_classifier_job(spark, folder):
    """Learn the fault classes from train engines, save the model, and predict all rows of test engines."""
    rows = versions.distinct_rows(_fd(spark, folder))
    sided = reliable_checkpoint(split.assign_split(rows, _sides(spark, folder)))
    out = output_folder(spark, "fault_classifier")
    classifier.save(spark, *classifier.fit_classifier(sided.where("split = 'train'")), f"{out}/model")
    found = classifier.classify(sided.where("split = 'test'"), *classifier.load(spark, f"{out}/model"))
    found = reliable_checkpoint(found)
    confusion = found.groupBy("fault_label", "predicted_label").agg(F.count(F.lit(1)).alias("rows"))
    confusion.coalesce(1).write.mode("overwrite").parquet(f"{out}/confusion")
    for row in spark.read.parquet(f"{out}/confusion").orderBy("fault_label", "predicted_label").collect():
        log.info("class %s predicted as %s: %d test rows", *row)
    return found


def normalize_by_regime_job(spark, folder):
    """Sensors standardised within the operating regime of their row; the regimes are saved."""
    telemetry = _telemetry26(spark, folder)
    model = regimes.fit_regimes(telemetry)
    model.save(spark, output_folder(spark, "regimes"))
    return model.transform(telemetry).select(ENTITY, ORDER, "regime", *SENSORS)


def fill_missing_readings_job(spark, folder):
    """Current telemetry with missing readings filled from neighbours in the same regime, written as a table."""
    telemetry = _telemetry26(spark, folder)
    out = output_folder(spark, "filled_telemetry")
    gaps.fill_missing(telemetry, regimes.fit_regimes(telemetry).regime(telemetry)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def date_level_shifts_job(spark, folder):
    """For each engine and sensor, when its level within the regime shifted, and how far."""
    telemetry = _telemetry26(spark, folder)
    return shifts.level_shifts(regimes.fit_regimes(telemetry).transform(telemetry))


def label_active_faults_job(spark, folder):
    """The labelled dataset with the label that each row's readings bear out, written as a table."""
    out = output_folder(spark, "active_faults")
    active.active_labels(versions.distinct_rows(_fd(spark, folder)), _catalog(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def engineer_features_job(spark, folder):
    """Features of train and test rows in a table each, and the statistics to make them for new readings."""
    rows = versions.distinct_rows(_fd(spark, folder))
    sided = reliable_checkpoint(split.assign_split(rows, _sides(spark, folder)))
    model = features.fit_levels(sided)
    out = output_folder(spark, "features")
    model.save(spark, f"{out}/model")
    found = reliable_checkpoint(features.level_features(sided, model))
    for side in ("train", "test"):
        found.where(F.col("split") == side).write.mode("overwrite").parquet(f"{out}/{side}")
    return spark.read.parquet(f"{out}/train", f"{out}/test")


# Pipelines ------------------------------------------------------------------------------------


def refresh_fault_dataset_job(spark, folder, first_until: str = "2026-06-01 00:00:00"):
    """The labelled dataset built from telemetry received before ``first_until`` (UTC) and then brought
    up to date with all of it, scored by the stored model."""
    feed = load(spark, folder, "telemetry")
    store = LabelledStore(spark, output_folder(spark, "refreshed_dataset"))
    until = int(datetime.fromisoformat(first_until).replace(tzinfo=timezone.utc).timestamp())
    for part in (feed.where(F.col("received_at") < F.timestamp_seconds(F.lit(until))), feed):
        store.refresh(versions.current_telemetry(part), _catalog(spark, folder), saved_model(spark, folder))
    return store.read()


def build_fault_dataset_job(spark, folder):
    """The labelled dataset from the complete rows of current telemetry; fails, writing no dataset,
    if a check fails."""
    return labelled.build_fault_dataset(
        spark, current(spark, folder), _catalog(spark, folder), output_folder(spark, "fault_dataset")
    )


def convert_raw_telemetry_job(spark, folder):
    """Parse the landed text; fail without writing if any line is malformed, else write CSV."""
    rows, problems = whitespace.parse_strict(load(spark, folder, "raw_lines"))
    bad = problems.count()
    if bad:
        sample = [(r["file_name"], r["line_no"]) for r in problems.select("file_name", "line_no").limit(5).collect()]
        raise InputError(f"{bad} malformed lines (more than 26 fields or a bad number), e.g. {sample}")
    out = output_folder(spark, "converted_telemetry")
    csv_export.write_csv(rows, out)
    return csv_export.read_csv(spark, out)


def ingest_raw_with_quarantine_job(spark, folder):
    good, bad = whitespace.parse_with_quarantine(load(spark, folder, "raw_lines"))
    out = output_folder(spark, "raw_ingest")
    good.write.mode("overwrite").parquet(f"{out}/telemetry")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/telemetry")


def quarantine_raw_lines_job(spark, folder):
    return whitespace.parse_with_quarantine(load(spark, folder, "raw_lines"))[1]


def raw_file_report_job(spark, folder):
    return whitespace.file_report(load(spark, folder, "raw_lines"))


def read_telemetry_csv_job(spark, folder):
    """Typed rows of the CSV exports; fails on a bad header, field count or number."""
    rows, problems = csv_export.parse_exports(load(spark, folder, "csv_lines"))
    bad = problems.count()
    if bad:
        sample = [r.asDict() for r in problems.limit(5).collect()]
        raise InputError(f"{bad} problems in the CSV exports, e.g. {sample}")
    return rows


def load_csv_inferred_job(spark, folder):
    """Load the CSV exports with types found from their values; report each column."""
    return inferred_csv.load_inferred(load(spark, folder, "csv_lines"), output_folder(spark, "inferred_csv"))


def check_csv_headers_job(spark, folder):
    return csv_export.check_csv_headers(load(spark, folder, "csv_lines"))


def write_csv_round_trip_job(spark, folder):
    out = output_folder(spark, "telemetry_csv")
    csv_export.write_csv(_telemetry26(spark, folder), out)
    return csv_export.read_csv(spark, out)


def export_sample_rows_job(spark, folder, n: int = 3000):
    sample = profile.head_rows(_telemetry26(spark, folder), n, keys=(ENTITY, ORDER))
    out = output_folder(spark, "telemetry_sample")
    csv_export.write_csv(sample, out, single_file=True)
    return csv_export.read_csv(spark, out)
