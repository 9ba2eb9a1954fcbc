"""Named jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; jobs that write use a fresh folder under the session's shared
checkpoint folder.  The flat table most jobs read is the labelled backfill of
``profile_source`` (``flat_table``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae.operators import careers as ca
from vitae.operators import flatten as fl
from vitae.operators import history as hi
from vitae.operators import reports as rp
from vitae.operators import search as se
from vitae.operators import sync as sy
from vitae.plans.backfill import backfill, backfill_counts
from vitae.sources.tables import read_table, scan_profiles

UTC = dt.timezone.utc
BACKFILL_TIME = dt.datetime(2023, 1, 1, tzinfo=UTC)
REPORT_TIME = dt.datetime(2025, 1, 1, tzinfo=UTC)


def source(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_source")


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_changes")


def flat_table(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled backfill of the source table (no write)."""
    flat, _ = backfill(source(spark, folder), BACKFILL_TIME, with_labels=True)
    return flat.select(sy.FLAT_COLUMNS)


# -- flattening ---------------------------------------------------------------


def resolve_profile_id_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.resolve_id(source(spark, folder))


def eligible_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.eligible_profiles(source(spark, folder))


def extract_identity_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.extract_identity(source(spark, folder))


def flatten_skills_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.flatten_skills(source(spark, folder))


def work_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.work_history(source(spark, folder))


def classify_nested_jobs_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.classify_nested_jobs(source(spark, folder))


def classify_legacy_jobs_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.classify_legacy_jobs(source(spark, folder))


def current_job_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.current_job(source(spark, folder))


def past_experience_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.past_experience(source(spark, folder))


def current_position_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.current_position(source(spark, folder))


def flatten_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return fl.flatten_profiles(source(spark, folder))


def dedupe_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = fl.flatten_rows(source(spark, folder))
    return sy.dedupe_rows(rows, payload=["id", "profile", "label"], keep=F.col("_eligible") & ~F.col("_failed"))


FLATTEN_ONE_ID = "65b2c0d1ffff00000000002a"


def flatten_one_job(spark: SparkSession, folder: str, profile_id: str = FLATTEN_ONE_ID) -> DataFrame:
    """The flat row one id would get; the id filter is applied before flattening."""
    # Rows with another row id cannot resolve to the id; this part reaches the scan.
    src = source(spark, folder).filter((F.col("id") == F.lit(profile_id)) | F.col("id").isNull())
    rows = fl.flatten_rows(src)
    keep = (F.col("original_id") == F.lit(profile_id)) & F.col("_eligible") & ~F.col("_failed")
    winners = sy.dedupe_rows(rows, payload=["id", "profile", "label", *sy.FIELD_COLUMNS], keep=keep)
    flat = winners.select(
        sy.KEY, *sy.FIELD_COLUMNS, F.col("profile").alias("full_jsonb"), "label"
    )
    return fl.with_search_text(flat).select(sy.PROFILE_COLUMNS)


def education_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return ca.education_history(flat_table(spark, folder))


def company_moves_job(spark: SparkSession, folder: str) -> DataFrame:
    return ca.company_moves(flat_table(spark, folder))


def experience_months_job(spark: SparkSession, folder: str, as_of: str = "2024-12") -> DataFrame:
    return ca.experience_months(flat_table(spark, folder), as_of)


def related_skills_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.related_skills(flat_table(spark, folder))


def same_person_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    from vitae.operators.persons import same_person_profiles

    return same_person_profiles(flat_store(spark, folder, "persons").read())


def scan_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_profiles(source(spark, folder))


# -- reports ------------------------------------------------------------------


def count_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.count_reconciliation(source(spark, folder), flat_table(spark, folder))


def missing_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.missing_count(source(spark, folder), flat_table(spark, folder))


def missing_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.missing_profiles(source(spark, folder), flat_table(spark, folder))


def missing_name_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.missing_name_count(flat_table(spark, folder))


def missing_name_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.missing_name_sample(flat_table(spark, folder))


def current_job_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.current_job_coverage(flat_table(spark, folder))


def work_experience_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.work_experience_sample(flat_table(spark, folder))


def duplicate_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates in the flat rows before deduplication."""
    return rp.duplicate_ids(fl.good_rows(source(spark, folder)))


def skills_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.skills_coverage(flat_table(spark, folder))


def top_skills_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.top_skills(flat_table(spark, folder))


def approx_top_skills_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.approx_top_skills(flat_table(spark, folder))


def top_companies_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.top_companies(flat_table(spark, folder))


def top_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.top_locations(flat_table(spark, folder))


def search_text_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.search_text_coverage(flat_table(spark, folder))


def completeness_pct_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.completeness_pct(flat_table(spark, folder))


def completeness_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.completeness_counts(flat_table(spark, folder))


def backfill_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return backfill_counts(source(spark, folder), flat_table(spark, folder))


def label_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.label_status(flat_table(spark, folder))


def label_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.label_coverage(flat_table(spark, folder))


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.column_profile(flat_table(spark, folder))


def label_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.label_completeness(flat_table(spark, folder))


def approx_distinct_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.approx_distinct_values(flat_table(spark, folder))


# -- search -------------------------------------------------------------------

TEXT_QUERY = "software engineer"
SKILLS_QUERY = "JavaScript"


def build_search_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return flat_table(spark, folder).select(sy.KEY, "search_text")


def search_profiles_job(spark: SparkSession, folder: str, query: str = TEXT_QUERY) -> DataFrame:
    terms = se.analyse_query(spark, query)
    return se.search_profiles(flat_table(spark, folder), terms).select(sy.KEY)


def search_profiles_ranked_job(spark: SparkSession, folder: str, query: str = TEXT_QUERY) -> DataFrame:
    """Searches a stored table, whose rows keep their lexeme counts."""
    stored = flat_store(spark, folder, "ranked").stored().filter(~F.col("_deleted"))
    return se.search_profiles_ranked(stored, se.analyse_query(spark, query))


def search_skills_job(spark: SparkSession, folder: str, query: str = SKILLS_QUERY) -> DataFrame:
    terms = se.analyse_query(spark, query)
    return se.search_skills(flat_table(spark, folder), terms).select(sy.KEY)


def search_postings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the postings clustered by lexeme and reads them back."""
    from vitae.session import work_dir

    path = work_dir(spark, "postings")
    se.write_postings(se.search_postings(flat_table(spark, folder)), path)
    return spark.read.parquet(path)


def find_by_company_job(spark: SparkSession, folder: str, pattern: str = "%labs%") -> DataFrame:
    return se.find_by_company(flat_table(spark, folder), pattern)


def find_by_skill_job(spark: SparkSession, folder: str, pattern: str = "%java%") -> DataFrame:
    return se.find_by_skill(flat_table(spark, folder), pattern)


def find_by_location_job(spark: SparkSession, folder: str, pattern: str = "%north%") -> DataFrame:
    return se.find_by_location(flat_table(spark, folder), pattern)


def find_by_label_job(spark: SparkSession, folder: str, label: str = "batch-2024-01") -> DataFrame:
    return se.find_by_label(flat_table(spark, folder), label)


def find_by_id_job(spark: SparkSession, folder: str) -> DataFrame:
    return se.find_by_id(flat_table(spark, folder), ids=[FLATTEN_ONE_ID, "missing-id"])


# -- synchronisation ----------------------------------------------------------


def _store(spark: SparkSession, name: str):
    from vitae.plans.sync import ProfileStore
    from vitae.session import work_dir

    return ProfileStore(spark, work_dir(spark, name))


def flat_store(spark: SparkSession, folder: str, name: str = "flat"):
    """A fresh store holding the labelled backfill of the folder's source, its rows not queued."""
    from vitae.plans.sync import run_backfill

    store = _store(spark, name)
    run_backfill(store, source(spark, folder), BACKFILL_TIME, with_labels=True, queue_jobs=False)
    return store


def applied_store(spark: SparkSession, folder: str, name: str = "sync"):
    """A fresh store after the labelled backfill and the whole change log."""
    from vitae.plans.sync import run_change_batch

    store = flat_store(spark, folder, name)
    run_change_batch(store, changes(spark, folder))
    return store


def backfill_flat_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    from vitae.plans.sync import run_backfill

    store = _store(spark, "backfill")
    run_backfill(store, source(spark, folder), BACKFILL_TIME, with_labels=False)
    return store.read()


def backfill_with_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return flat_store(spark, folder, "backfill").read()


def full_refresh_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    from vitae.plans.sync import run_backfill

    store = applied_store(spark, folder, "refresh")
    run_backfill(store, source(spark, folder), BACKFILL_TIME, with_labels=True, replace=True)
    return store.read()


def apply_change_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return applied_store(spark, folder).read()


def _distinct_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The classified changes of the log, materialised since their users read them more than once."""
    from vitae.session import checkpoint_dir

    checkpoint_dir(spark)
    return sy.distinct_changes(sy.classify_changes(changes(spark, folder))).checkpoint(eager=True)


def _applied(spark: SparkSession, folder: str) -> DataFrame:
    """Changes applied to the flat table, each with its effect."""
    return sy.applied_changes(sy.as_stored(flat_table(spark, folder)), _distinct_changes(spark, folder))


def change_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return sy.change_counts(_applied(spark, folder))


def profile_change_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return sy.change_activity(_applied(spark, folder))


def profile_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return hi.profile_history(sy.as_stored(flat_table(spark, folder)), _distinct_changes(spark, folder))


def find_drifted_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the change log has moved away from the folder's source."""
    from vitae.operators.drift import find_drifted_profiles

    return find_drifted_profiles(flat_table(spark, folder), applied_store(spark, folder, "drift").read())


def sync_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records every change's outcome, and failed changes in the dead-letter table."""
    store = _store(spark, "outcomes")
    store.record_outcomes(_distinct_changes(spark, folder), "log")
    return store.outcomes.read()


def recent_update_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.recent_update_stats(applied_store(spark, folder).read(), REPORT_TIME)


def _incoming(spark: SparkSession, folder: str) -> DataFrame:
    incoming = sy.latest_synced(sy.classify_changes(changes(spark, folder)))
    return fl.with_search_text(incoming)


def upsert_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    target = flat_table(spark, folder).select(sy.PROFILE_COLUMNS)
    return sy.upsert_rows(target, _incoming(spark, folder).select(sy.PROFILE_COLUMNS))


def upsert_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    target = flat_table(spark, folder).select(sy.PROFILE_COLUMNS)
    listed = [c for c in sy.PROFILE_COLUMNS if c not in (sy.KEY, "label")]
    return sy.upsert_columns(target, _incoming(spark, folder), listed)


def delete_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    classified = sy.classify_changes(changes(spark, folder))
    return sy.delete_profiles(flat_table(spark, folder), classified).select(sy.KEY)


def relabel_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    from vitae.plans.sync import run_relabel

    store = flat_store(spark, folder, "relabel")
    run_relabel(store, read_table(spark, folder, "relabel_requests"), REPORT_TIME)
    return store.read().select(sy.KEY, "label")


def _queued(spark: SparkSession, folder: str):
    """A store whose queue, log and outbox hold the jobs of the applied changes."""
    from vitae.operators import queue as qu

    store = _store(spark, "queue")
    written = _applied(spark, folder).filter(F.col("outcome") == sy.SYNCED).select(sy.KEY, "seq", "ts")
    store.publish_jobs(qu.enqueue_vectorization(written), "log")
    return store


def enqueue_vectorization_job(spark: SparkSession, folder: str) -> DataFrame:
    return _queued(spark, folder).queue.read().drop("writer")


def vectorization_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return _queued(spark, folder).queue_log.read()


def vectorization_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return _queued(spark, folder).outbox.read()


def vectorize_queued_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The embedding of every profile that the change log queued, and how many jobs it served."""
    from vitae.plans.vectorize import DONE, embedding_table, job_status, run_vectorization

    store = applied_store(spark, folder, "vectorize")
    run_vectorization(store, REPORT_TIME)
    served = job_status(store).filter(F.col("status") == DONE).groupBy(F.col("profile_id").alias(sy.KEY)).count()
    return embedding_table(store).read().join(served.withColumnRenamed("count", "jobs"), sy.KEY)


def nearest_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles nearest to each logged free-text search."""
    from vitae.operators.embeddings import nearest_profiles, profile_embeddings

    stored = flat_store(spark, folder, "nearest").stored().filter(~F.col("_deleted"))
    requests = read_table(spark, folder, "search_requests").filter(F.col("kind") == "text")
    return nearest_profiles(profile_embeddings(stored), requests)


def refresh_search_postings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The postings that the change log adds to and removes from the stored ones."""
    from vitae.plans.postings import PostingsIndex
    from vitae.plans.sync import run_change_batch

    store = flat_store(spark, folder, "postings")
    index = PostingsIndex(store)
    index.refresh()
    run_change_batch(store, changes(spark, folder))
    return index.refresh()


def saved_search_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles that match each logged search only since the change log was applied."""
    from vitae.plans.batch_search import new_matches
    from vitae.plans.sync import run_change_batch

    store = flat_store(spark, folder, "digest")
    before = store.read()
    run_change_batch(store, changes(spark, folder))
    return new_matches(before, store.read(), read_table(spark, folder, "search_requests"))


def refresh_report_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the reports before and after the change log is streamed into the table."""
    from vitae.plans.report_counts import ReportCounts, compared_counts
    from vitae.session import work_dir
    from vitae.streaming.sync_stream import sync_change_stream

    store = flat_store(spark, folder, "counts")
    counts = ReportCounts(store)
    counts.refresh()
    before = counts.read().checkpoint(eager=True)
    log = stream_path(folder, "profile_changes")
    sync_change_stream(spark, log, store, work_dir(spark, "checkpoint"), followers=[counts]).awaitTermination()
    return compared_counts(before, counts.read())


# -- snapshots, exports and streams --------------------------------------------

SNAPSHOT_TIME = dt.datetime(2025, 1, 1, tzinfo=UTC)
EXPIRY_DAY = dt.date(2025, 1, 10)


def _snapshots(spark: SparkSession, name: str = "snapshots"):
    from vitae.operators.snapshots import SnapshotStore
    from vitae.session import work_dir

    return SnapshotStore(spark, work_dir(spark, name))


def stream_path(folder: str, name: str) -> str:
    """A table's single file as a stream source path.

    File stream sources read a folder or a glob; a one-character class makes
    the file's own name a glob that matches only it.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def create_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    from vitae.plans.recovery import take_snapshot

    return take_snapshot(flat_store(spark, folder), _snapshots(spark), SNAPSHOT_TIME)


def list_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    from vitae.operators.snapshots import list_snapshots

    return list_snapshots(read_table(spark, folder, "backup_catalog"))


def expire_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expires snapshots of a catalog loaded from the folder's catalog table."""
    from vitae.operators.snapshots import expire_snapshots

    snaps = _snapshots(spark)
    catalog = (
        read_table(spark, folder, "backup_catalog")
        .withColumn("log_position", F.lit(None).cast("bigint"))
        .withColumn("location", F.lit(None).cast("string"))
    )
    snaps.catalog.write(catalog)
    plan, _ = expire_snapshots(snaps, EXPIRY_DAY)
    return plan


def verify_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    from vitae.operators.snapshots import verify_integrity

    return verify_integrity(flat_table(spark, folder))


def export_flat_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the flat table as CSV and reads the files back."""
    from vitae.session import work_dir
    from vitae.sources.exports import export_csv, read_csv

    path = work_dir(spark, "csv")
    export_csv(flat_table(spark, folder), path)
    return read_csv(spark, path)


def export_flat_json_job(spark: SparkSession, folder: str) -> DataFrame:
    from vitae.session import work_dir
    from vitae.sources.exports import export_json

    count = export_json(flat_table(spark, folder), work_dir(spark, "json"))
    return spark.createDataFrame([(count,)], "record_count bigint")


def load_profile_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the folder's landing files into source rows and rejected files."""
    from vitae.session import work_dir
    from vitae.streaming.file_stream import FileLoadTables

    tables = FileLoadTables(spark, work_dir(spark, "files"))
    tables.write(read_table(spark, folder, "profile_files"), "load")
    return tables.rows.read().drop("modified_at")


def _ingested(spark: SparkSession, folder: str):
    """A store with the folder's landing files loaded into it, and the tables of loaded rows."""
    from vitae.plans.ingest import ingest_files
    from vitae.session import work_dir
    from vitae.streaming.file_stream import FileLoadTables

    store = flat_store(spark, folder, "ingest")
    tables = FileLoadTables(spark, work_dir(spark, "files"))
    ingest_files(store, tables, read_table(spark, folder, "profile_files"), "load", REPORT_TIME)
    return store, tables


def ingest_profile_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table after the folder's landing files are loaded into it."""
    return _ingested(spark, folder)[0].read().select(sy.PROFILE_COLUMNS)


def refresh_with_landed_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table rebuilt from scratch after files have landed: it keeps their profiles."""
    from vitae.plans.sync import run_backfill

    store, tables = _ingested(spark, folder)
    run_backfill(store, tables.source(source(spark, folder)), BACKFILL_TIME, with_labels=True, replace=True)
    return store.read().select(sy.PROFILE_COLUMNS)


def _stream_sync(spark: SparkSession, folder: str, name: str):
    from vitae.session import work_dir
    from vitae.streaming.sync_stream import sync_change_stream

    store = flat_store(spark, folder, name)
    query = sync_change_stream(spark, stream_path(folder, "profile_changes"), store, work_dir(spark, "checkpoint"))
    query.awaitTermination()
    return store


def sync_change_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_sync(spark, folder, "stream").read()


def sync_second_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table after a second writer's log is streamed into it from its own checkpoint.

    Change positions order both logs together, so a late change of either never
    undoes a newer one of the other; at equal positions the first log's stays.
    """
    from vitae.session import work_dir
    from vitae.streaming.sync_stream import sync_change_stream

    store = _stream_sync(spark, folder, "two-logs")
    query = sync_change_stream(spark, stream_path(folder, "bulk_changes"), store, work_dir(spark, "checkpoint"))
    query.awaitTermination()
    return store.read()


def stream_vectorization_outbox_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a consumer of the outbox receives while the change log is streamed into the table."""
    from vitae.plans.sync import OUTBOX
    from vitae.session import work_dir
    from vitae.sources.store import BatchTable
    from vitae.streaming.outbox import deliver_requests

    store = _stream_sync(spark, folder, "outbox")
    received = BatchTable(spark, work_dir(spark, "received"), OUTBOX)
    deliver_requests(spark, store, work_dir(spark, "checkpoint"), received.write).awaitTermination()
    return received.read()


def data_validation_suite_job(spark: SparkSession, folder: str) -> DataFrame:
    from vitae.plans.validation import validation_summary, write_validation_samples
    from vitae.session import work_dir

    src, flat = source(spark, folder), flat_table(spark, folder)
    out = work_dir(spark, "validation")
    write_validation_samples(src, flat, out)
    validation_summary(src, flat).write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def batch_search_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    from vitae.plans.batch_search import batch_search
    from vitae.session import checkpoint_dir

    checkpoint_dir(spark)
    return batch_search(flat_table(spark, folder), read_table(spark, folder, "search_requests"))
