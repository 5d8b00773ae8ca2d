"""Runnable jobs: each takes a session and a delivery root folder.

A job reads the raw tables below ``root``, runs one report or pipeline
step over all of them and returns its result as a DataFrame. Jobs that must
leave tables or views behind write them below the cluster's shared
checkpoint folder, in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mailyard.operators import bridges, groups, history, topics
from mailyard.operators import bursts as B
from mailyard.operators import conversations as V
from mailyard.operators import directory as U
from mailyard.operators import edges as E
from mailyard.operators import folders as D
from mailyard.operators import graph as G
from mailyard.operators import identity as I
from mailyard.operators import legacy as L
from mailyard.operators import messages as M
from mailyard.operators import quality as Q
from mailyard.operators import recovery as N
from mailyard.operators import reports as R
from mailyard.operators import roster as O
from mailyard.operators import search as H
from mailyard.operators import sketches as K
from mailyard.operators import terms as X
from mailyard.operators import threads as T
from mailyard.plans.current_tables import CurrentTables, apply_deliveries
from mailyard.plans.ingest import Ingest
from mailyard.plans.warehouse import Warehouse
from mailyard.schemas import DEFAULT_DOMAIN, EMAILS
from mailyard.session import materialize, run_dir
from mailyard.sources import archives as A
from mailyard.sources import interchange as C
from mailyard.sources import mbox
from mailyard.sources.mailbox import is_message_path
from mailyard.streaming import mail_stream as W
from mailyard.tables import MailTables


# What a report on headers alone leaves unread.
_BODY = ("body",)
_FROM_BODY = ("body", "is_forwarded", "is_chain", "chain_count")


# --- scanning and parsing -------------------------------------------------


def scan_mailbox(spark: SparkSession, root: str) -> DataFrame:
    return Ingest(spark, root).files


def message_headers(spark: SparkSession, root: str) -> DataFrame:
    return M.message_headers(Ingest(spark, root).files)


def message_body(spark: SparkSession, root: str) -> DataFrame:
    return M.message_body(Ingest(spark, root).files)


def message_key(spark: SparkSession, root: str) -> DataFrame:
    return M.message_key(M.message_headers(Ingest(spark, root).files))


def utc_date(spark: SparkSession, root: str) -> DataFrame:
    return M.utc_date(M.message_headers(Ingest(spark, root).files))


def display_names(spark: SparkSession, root: str) -> DataFrame:
    return M.display_names(M.message_headers(Ingest(spark, root).files))


def forward_flag(spark: SparkSession, root: str) -> DataFrame:
    return M.forward_flags(Ingest(spark, root).files)


def chain_depth(spark: SparkSession, root: str) -> DataFrame:
    return M.chain_depths(Ingest(spark, root).files)


def emails_table(spark: SparkSession, root: str) -> DataFrame:
    """The emails table; rejected files are written to ``rejects`` beside it."""
    work = run_dir(spark, "emails_table")
    parsed = materialize(Ingest(spark, root).parsed, f"{work}/parsed")
    M.rejects(parsed).write.mode("overwrite").parquet(f"{work}/rejects")
    return M.accepted(parsed)


def emails_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of every message with the time it was current, and return the written table."""
    tables = MailTables(spark, root)
    files = tables.mail_files.select("path", F.col("modified").alias("at"), "content")
    landed = tables.table("mail_landings").select("path", F.col("landed_at").alias("at"), "content")
    return materialize(history.emails_history(files.unionByName(landed)), f"{run_dir(spark, 'emails_history')}/history")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.reject_summary(Ingest(spark, root).parsed)


# --- the user directory ---------------------------------------------------


def address_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    return U.address_name_pairs(Ingest(spark, root).emails)


def message_users(spark: SparkSession, root: str) -> DataFrame:
    return Ingest(spark, root).landing_users


def employee_flag(spark: SparkSession, root: str) -> DataFrame:
    return U.employee_flags(Ingest(spark, root).landing_users, DEFAULT_DOMAIN)


def named_users(spark: SparkSession, root: str) -> DataFrame:
    return U.named_users(Ingest(spark, root).landing_users)


def nameless_users(spark: SparkSession, root: str) -> DataFrame:
    return U.nameless_users(Ingest(spark, root).landing_users)


def users_table(spark: SparkSession, root: str) -> DataFrame:
    return Ingest(spark, root).users


def name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return U.name_conflicts(Ingest(spark, root).landing_users)


def fuzzy_user_names(spark: SparkSession, root: str) -> DataFrame:
    return U.fuzzy_user_names(Ingest(spark, root).landing_users)


# --- reports --------------------------------------------------------------


def total_users(spark: SparkSession, root: str) -> DataFrame:
    return R.total_users(Ingest(spark, root).users)


def total_employees(spark: SparkSession, root: str) -> DataFrame:
    return R.total_employees(Ingest(spark, root).users)


def duplicated_users(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicated_users(Ingest(spark, root).users)


def duplicated_name_count(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicated_name_count(Ingest(spark, root).users)


def employee_estimate(spark: SparkSession, root: str) -> DataFrame:
    return R.employee_estimate(Ingest(spark, root).users)


def total_emails(spark: SparkSession, root: str) -> DataFrame:
    return R.total_emails(Ingest(spark, root).emails)


def _published(spark: SparkSession, root: str, job: str) -> Warehouse:
    """Write this run's emails and users and publish the dev views over them."""
    work = run_dir(spark, job)
    emails = materialize(Ingest(spark, root).emails, f"{work}/emails")
    U.users_table(U.message_users(emails)).write.parquet(f"{work}/users")
    wh = Warehouse(spark, f"{work}/warehouse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.dev} LOCATION '{work}/warehouse/{wh.dev}'")
    wh.publish_views(f"parquet.`{work}/emails`", f"parquet.`{work}/users`")
    wh.published_tables = (emails, spark.read.parquet(f"{work}/users"))
    return wh


def emails_per_sender(spark: SparkSession, root: str) -> DataFrame:
    """Messages per sender, published as the dev view ``emails_per_sender``."""
    wh = _published(spark, root, "emails_per_sender")
    return spark.table(f"{wh.dev}.emails_per_sender")


def top_senders(spark: SparkSession, root: str) -> DataFrame:
    return R.top_senders(Ingest(spark, root).emails, 100)


def chain_emails(spark: SparkSession, root: str) -> DataFrame:
    return R.chain_emails(Ingest(spark, root).emails)


def total_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    return R.total_chain_depth(Ingest(spark, root).emails)


def forwarded_emails(spark: SparkSession, root: str) -> DataFrame:
    return R.forwarded_emails(Ingest(spark, root).emails)


def forward_ratio(spark: SparkSession, root: str) -> DataFrame:
    return R.forward_ratio(Ingest(spark, root).emails)


def employee_email_totals(spark: SparkSession, root: str) -> DataFrame:
    """Internal versus all messages, published as the dev view ``total_emails_sent``."""
    wh = _published(spark, root, "employee_email_totals")
    return spark.table(f"{wh.dev}.total_emails_sent")


def percent_internal(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root).written("percent_internal", *_FROM_BODY)
    return R.percent_internal(R.employee_email_totals(ing.emails, ing.users))


def results_summary(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures, from the emails and users published with the dev views."""
    wh = _published(spark, root, "results_summary")
    return R.results_summary(*wh.published_tables)


def internal_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root).written("internal_share_by_month", *_BODY)
    return R.internal_share_by_month(ing.emails, ing.users)


def weekly_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_hour_profile(Ingest(spark, root).emails, DEFAULT_DOMAIN)


def mailbox_summary(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root)
    return R.mailbox_summary(ing.message_files, ing.emails)


# --- checks ---------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root).written("check_not_null", *_BODY)
    return Q.check_not_null(ing.emails, ing.landing_users)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root).written("check_primary_key", *_FROM_BODY)
    return Q.check_primary_key(ing.emails, ing.users)


def orphan_senders(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root).written("orphan_senders", *_FROM_BODY)
    return R.orphan_senders(ing.emails, ing.users)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root).written("integrity_report", *_BODY)
    return Q.integrity_report(ing.emails, ing.users)


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root)
    return Q.control_totals(ing.tables.mail_files, ing.files, ing.parsed)


def header_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.header_quality_report(Ingest(spark, root).files)




# --- edges, threads and text ----------------------------------------------


def recipient_edges(spark: SparkSession, root: str) -> DataFrame:
    """The sender-to-recipient edge table, written for network analysis."""
    work = run_dir(spark, "recipient_edges")
    return materialize(E.recipient_edges(Ingest(spark, root).emails), f"{work}/edges")


def _edges(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The edge table, written once so that every branch of ``job`` reads it."""
    return materialize(E.recipient_edges(Ingest(spark, root).emails), f"{run_dir(spark, job)}/edges")


def correspondent_degrees(spark: SparkSession, root: str) -> DataFrame:
    return E.correspondent_degrees(_edges(spark, root, "correspondent_degrees"))


def mutual_correspondents(spark: SparkSession, root: str) -> DataFrame:
    return E.mutual_correspondents(_edges(spark, root, "mutual_correspondents"))


def top_recipients(spark: SparkSession, root: str) -> DataFrame:
    return E.top_recipients(E.recipient_edges(Ingest(spark, root).emails), 100)


def recipient_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return E.recipient_count_distribution(Ingest(spark, root).emails)


def first_contact_month(spark: SparkSession, root: str) -> DataFrame:
    return E.first_contact_month(E.recipient_edges(Ingest(spark, root).emails))


def monthly_sender_activity(spark: SparkSession, root: str) -> DataFrame:
    return E.monthly_sender_activity(Ingest(spark, root).written("monthly_sender_activity", *_BODY).emails)


def subject_threads(spark: SparkSession, root: str) -> DataFrame:
    return T.subject_threads(Ingest(spark, root).written("subject_threads", *_BODY).emails)


def reply_latency(spark: SparkSession, root: str) -> DataFrame:
    return T.reply_latency(Ingest(spark, root).emails)


def sender_response_rates(spark: SparkSession, root: str) -> DataFrame:
    emails = Ingest(spark, root).written("sender_response_rates", *_FROM_BODY).emails
    return V.sender_response_rates(emails, T.reply_latency(emails))


def reply_trees(spark: SparkSession, root: str) -> DataFrame:
    emails = Ingest(spark, root).written("reply_trees", *_FROM_BODY).emails
    return V.reply_trees(emails, T.reply_latency(emails))


def thread_participants(spark: SparkSession, root: str) -> DataFrame:
    return V.thread_participants(Ingest(spark, root).emails)


def missing_mailbox_copies(spark: SparkSession, root: str) -> DataFrame:
    return V.missing_mailbox_copies(Ingest(spark, root).written("missing_mailbox_copies", *_FROM_BODY).emails)


def search_messages(spark: SparkSession, root: str, query: str = "gas contract price", k: int = 100) -> DataFrame:
    """Index all messages by their words, then return the ``k`` best matches of ``query``."""
    index = f"{run_dir(spark, 'search_messages')}/index"
    H.write_index(materialize(T.dedupe_mailbox_copies(Ingest(spark, root).emails), f"{index}/messages"), index)
    return H.search(spark, index, query, k)


def quoted_messages(spark: SparkSession, root: str) -> DataFrame:
    return T.quoted_messages(Ingest(spark, root).emails)


def _with_quotes(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Accepted messages as quotes are matched with them: X-From header, and a body only where it quotes something."""
    parsed = Ingest(spark, root).parsed.where("reject_reason is null")
    needed = ["source_folder", "sender", "subject", "date", "x_from_h", "is_chain", F.when(F.col("is_chain"), F.col("body")).alias("body")]
    return materialize(parsed.select(*needed), f"{run_dir(spark, job)}/parsed")


def recover_quoted_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages known from quotes in chain bodies, and whether the archive has them."""
    return N.recovered_messages(_with_quotes(spark, root, "recover_quoted_messages"))


def quoted_users(spark: SparkSession, root: str) -> DataFrame:
    """People named in quoted messages, with the address each writes from."""
    return N.quoted_users(_with_quotes(spark, root, "quoted_users"))


def folder_classifier(spark: SparkSession, root: str, since: str = "2001-07-01 00:00:00") -> DataFrame:
    """Learn folders from mail dated before ``since`` and predict those of all other mail."""
    work = run_dir(spark, "folder_classifier")
    emails = Ingest(spark, root).written("folder_classifier").emails
    earlier = F.coalesce(F.col("date") < F.lit(since).cast("timestamp_ntz"), F.lit(False))
    filed = emails.where(earlier)
    if filed.isEmpty():  # nothing to learn from
        return emails.select("source_folder", D.folder(F.col("source_folder")).alias("folder"), F.lit(None).cast("string").alias("predicted_folder"))
    D.train(filed, f"{work}/model")
    return D.predict(emails.where(~earlier), f"{work}/model")


def topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn what message bodies are about, each message once, and name every email's main topic."""
    model = f"{run_dir(spark, 'topic_model')}/model"
    emails = Ingest(spark, root).written("topic_model").emails
    if topics.train(materialize(T.dedupe_mailbox_copies(emails).select("source_folder", "body"), f"{model}-messages"), model):
        return topics.label(emails, model)
    unknown = F.lit(None)
    return emails.select("source_folder", unknown.cast("int").alias("topic"), unknown.cast("double").alias("share"), unknown.cast("string").alias("topic_words"))


def dedupe_mailbox_copies(spark: SparkSession, root: str) -> DataFrame:
    return T.dedupe_mailbox_copies(Ingest(spark, root).emails)


def body_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return X.body_term_counts(Ingest(spark, root).emails)


def near_duplicate_bodies(spark: SparkSession, root: str) -> DataFrame:
    return X.near_duplicate_bodies(T.dedupe_mailbox_copies(Ingest(spark, root).emails))


# --- estimates --------------------------------------------------------------


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_distinct_addresses(Ingest(spark, root).landing_users)


def approx_distinct_correspondents(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_distinct_correspondents(E.recipient_edges(Ingest(spark, root).emails))


def approx_top_senders(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_top_senders(Ingest(spark, root).emails)


def approx_message_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_message_size_quantiles(Ingest(spark, root).message_files)


# --- graphs ---------------------------------------------------------------


def pagerank_correspondents(spark: SparkSession, root: str) -> DataFrame:
    return G.pagerank(_edges(spark, root, "pagerank_correspondents"))


def connected_correspondents(spark: SparkSession, root: str) -> DataFrame:
    return G.connected_components(_edges(spark, root, "connected_correspondents"))


def shortest_hops(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root).written("shortest_hops", *_FROM_BODY)
    top = R.top_senders(ing.emails, 1).first()
    return G.shortest_hops(E.recipient_edges(ing.emails), top.sender if top else None)


def label_propagation_communities(spark: SparkSession, root: str) -> DataFrame:
    return G.label_propagation(_edges(spark, root, "label_propagation_communities"), 10)


def core_correspondents(spark: SparkSession, root: str) -> DataFrame:
    """How deep each address sits in the tightly knit core of the correspondence graph."""
    return G.core_numbers(_edges(spark, root, "core_correspondents"))


def bridge_correspondents(spark: SparkSession, root: str) -> DataFrame:
    """The share of shortest correspondence paths that run through each address."""
    return bridges.betweenness(_edges(spark, root, "bridge_correspondents"))


def recipient_groups(spark: SparkSession, root: str) -> DataFrame:
    """The 100 groups of people whom messages most often address together."""
    emails = Ingest(spark, root).written("recipient_groups", *_FROM_BODY).emails
    return groups.recipient_groups(T.dedupe_mailbox_copies(emails.where("message_id is not null")))


def mail_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a sender wrote far more often than usual."""
    emails = Ingest(spark, root).written("mail_bursts", *_FROM_BODY).emails
    return B.sender_bursts(T.dedupe_mailbox_copies(emails.where("message_id is not null")))


def triangle_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.triangle_counts(_edges(spark, root, "triangle_counts"))


# --- roster and mailing lists -----------------------------------------------


def sender_department_asof(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root)
    return O.sender_department_asof(ing.emails, ing.tables.staff_roster)


def emails_by_department(spark: SparkSession, root: str) -> DataFrame:
    """The emails table written by department, so that users need not always query one large table."""
    ing = Ingest(spark, root).written("emails_by_department")
    path = f"{run_dir(spark, 'emails_by_department')}/emails"
    O.with_department(ing.emails, ing.tables.staff_roster).write.partitionBy("department").parquet(path)
    written = spark.read.schema(StructType([*EMAILS, StructField("department", StringType())])).parquet(path)
    # Parquet folders hold an empty name as NULL; no NULL is ever written.
    return O.emails_by_department(written.fillna("", ["department"]))


def department_mail_flow(spark: SparkSession, root: str) -> DataFrame:
    edges = _edges(spark, root, "department_mail_flow")
    return O.department_mail_flow(edges, MailTables(spark, root).staff_roster)


def staff_without_mail(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root)
    return O.staff_without_mail(ing.tables.staff_roster, ing.users)


def unknown_internal_addresses(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root).written("unknown_internal_addresses", *_FROM_BODY)
    return O.unknown_internal_addresses(ing.landing_users, ing.tables.staff_roster, ing.tables.mailing_lists)


def users_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Directory split by department; the split directory is written partitioned."""
    ing = Ingest(spark, root)
    work = run_dir(spark, "users_by_department")
    grouped = O.department_groups(ing.users, ing.tables.staff_roster)
    grouped.write.partitionBy("department").parquet(f"{work}/directory")
    written = spark.read.schema(grouped.schema).parquet(f"{work}/directory")
    # As for emails: folders hold an empty name as NULL, and may hold one that looks like a number.
    return O.users_by_department(written.fillna("", ["department"]))


def employee_estimate_without_lists(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root).written("employee_estimate_without_lists", *_FROM_BODY)
    return O.employee_estimate_without_lists(ing.users, ing.tables.mailing_lists)


def mailing_list_closure(spark: SparkSession, root: str) -> DataFrame:
    return O.mailing_list_closure(MailTables(spark, root).mailing_lists)


def expand_mailing_lists(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root)
    return O.expand_mailing_lists(E.recipient_edges(ing.emails), ing.tables.mailing_lists)


# --- archive deliveries ------------------------------------------------------


def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    return A.scan_archive(MailTables(spark, root).mail_archives)


def archive_integrity(spark: SparkSession, root: str) -> DataFrame:
    return A.archive_integrity(MailTables(spark, root).mail_archives)


def _land(spark: SparkSession, job: str, emails: DataFrame, users: DataFrame, rejects: DataFrame) -> dict:
    """Write one ingest's landing emails, users and rejects to a fresh folder."""
    work = run_dir(spark, job)
    out = {"emails": emails, "users": users, "rejects": rejects}
    return {name: materialize(df, f"{work}/{name}") for name, df in out.items()}


def ingest_mail_archives(spark: SparkSession, root: str) -> DataFrame:
    """Expand and parse archive deliveries; landing tables are written alongside.

    The expanded members are written once, so the parse, the rejects and the
    landing users all read them instead of decompressing every archive again.
    """
    ing = Ingest(spark, root)
    work = run_dir(spark, "ingest_mail_archives")
    ing.archive_members = materialize(ing.archive_members, f"{work}/members")
    parsed = materialize(ing.archive_parsed, f"{work}/parsed")
    emails = M.accepted(parsed)
    rejects = M.rejects(parsed).unionByName(ing.corrupt_archives)
    landed = _land(spark, "ingest_mail_archives", emails, U.message_users(emails), rejects)
    return landed["emails"]


class ControlTotalError(RuntimeError):
    """Message files were lost or doubled between listing and landing."""


def ingest_mailbox_tree(spark: SparkSession, root: str) -> DataFrame:
    """Parse the tree into landing emails, users and rejects, with a control total.

    Raises :class:`ControlTotalError` when the distinct message paths listed
    differ in number from emails plus rejects.
    """
    ing = Ingest(spark, root)
    work = run_dir(spark, "ingest_mailbox_tree")
    parsed = materialize(ing.parsed, f"{work}/parsed")
    emails = M.accepted(parsed)
    landed = _land(spark, "ingest_mailbox_tree", emails, U.message_users(emails), M.rejects(parsed))
    listed = ing.tables.mail_files.where(is_message_path(F.col("path"))).select("path").distinct().count()
    written = landed["emails"].count() + landed["rejects"].count()
    if listed != written:
        raise ControlTotalError(f"{listed} message files but {written} emails and rejects")
    return landed["emails"]


def archive_tree_consistency(spark: SparkSession, root: str) -> DataFrame:
    ing = Ingest(spark, root)
    return Q.archive_tree_consistency(ing.emails, ing.archive_emails, M.rejects(ing.archive_parsed))


# --- the warehouse -------------------------------------------------------------


def open_warehouse(spark: SparkSession, job: str, location: str | None = None, prefix: str | None = None) -> Warehouse:
    """The standing warehouse at ``location``, created if absent; without a location, a new one for this run."""
    work = run_dir(spark, job)
    return Warehouse(spark, location or f"{work}/warehouse", prefix or f"{job}_{work.rsplit('/', 1)[-1][:8]}_").create()


def _load(wh: Warehouse, root: str, job: str, domain: str) -> tuple[DataFrame, bool]:
    """Land the tree's ingest, check it and promote it if clean."""
    ing = Ingest(wh.spark, root, domain).written(job)
    wh.land(ing.emails, ing.landing_users, ing.rejects)
    return wh.check_and_promote()


def load_warehouse(
    spark: SparkSession, root: str, location: str | None = None, prefix: str | None = None, domain: str = DEFAULT_DOMAIN
) -> DataFrame:
    """Create the layers if absent, land the tree's ingest, check it and promote if clean."""
    return _load(open_warehouse(spark, "load_warehouse", location, prefix), root, "load_warehouse", domain)[0]


def promote_tables(
    spark: SparkSession, root: str, location: str | None = None, prefix: str | None = None, domain: str = DEFAULT_DOMAIN
) -> DataFrame:
    """Promote landing to source only when every check passes; report the tables."""
    wh = open_warehouse(spark, "promote_tables", location, prefix)
    _, promoted = _load(wh, root, "promote_tables", domain)
    return wh.source_report(promoted)


def clean_and_promote(
    spark: SparkSession, root: str, location: str | None = None, prefix: str | None = None, domain: str = DEFAULT_DOMAIN
) -> DataFrame:
    """Move messages that would fail the load checks to quarantine, then promote the rest.

    Raw mail files the same message in several mailboxes, and a repeated key
    blocks every load. One row per table, view or quarantine reason: ``layer,
    name, rows``.
    """
    wh = open_warehouse(spark, "clean_and_promote", location, prefix)
    ing = Ingest(spark, root, domain).written("clean_and_promote")
    wh.land(ing.emails, ing.landing_users, ing.rejects)
    return wh.clean_and_promote()


def refresh_warehouse(
    spark: SparkSession, root: str, prefix: str | None = None, domain: str = DEFAULT_DOMAIN, location: str | None = None
) -> DataFrame:
    """The whole refresh: ingest tree and archives, load, check, promote, report.

    Returns one row per stage with its row count. The results summary is
    written to the dev layer only after a promotion.
    """
    work = run_dir(spark, "refresh_warehouse")
    wh = open_warehouse(spark, "refresh_warehouse", location, prefix)
    ing = Ingest(spark, root, domain)
    parsed = materialize(ing.parsed, f"{work}/parsed")
    ing.archive_members = materialize(ing.archive_members, f"{work}/members")
    archive_parsed = materialize(ing.archive_parsed, f"{work}/archive_parsed")
    emails = M.accepted(parsed).unionByName(M.accepted(archive_parsed))
    rejects = M.rejects(parsed).unionByName(M.rejects(archive_parsed)).unionByName(ing.corrupt_archives)
    wh.land(emails, U.message_users(emails, domain), rejects)
    checks, promoted = wh.check_and_promote()
    if promoted:
        source = wh.source_tables()
        summary = R.results_summary(source["emails"], source["users"])
        summary.write.mode("overwrite").saveAsTable(f"{wh.dev}.results_summary")
    counts = {
        "message_files": parsed.count() + archive_parsed.count(),
        "emails": wh.table(f"{wh.landing}.emails").count(),
        "rejects": wh.table(f"{wh.landing}.rejects").count(),
        "landing_users": wh.table(f"{wh.landing}.users").count(),
        "failed_checks": checks.where(F.col("violations") > 0).count(),
        "promoted": int(promoted),
    }
    return spark.createDataFrame(list(counts.items()), "stage string, rows bigint")


def upsert_users(spark: SparkSession, root: str, location: str | None = None, prefix: str | None = None) -> DataFrame:
    """Merge the archive delivery's landing users into the standing directory.

    An empty directory is first filled from the mailbox tree. The merge
    writes a new version from the directory plus the new rows and repoints
    the table, so a failed merge leaves the old version and a second merge of
    the same rows changes nothing.
    """
    ing = Ingest(spark, root)
    wh = open_warehouse(spark, "upsert_users", location, prefix)
    table = f"{wh.source}.users"
    if wh.table(table).isEmpty():
        wh.replace_tables({"users": ing.users})
    wh.replace_tables({"users": U.upsert_users(wh.table(table), ing.archive_landing_users)})
    return wh.table(table)


def sync_warehouse(spark: SparkSession, root: str, location: str | None = None, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Apply each later delivery of mailbox files to standing emails, rejects and users tables.

    ``location`` names tables kept from earlier runs; without it they start
    from the mailbox tree. Deliveries already applied are not applied again.
    """
    tables = CurrentTables(spark, location or f"{run_dir(spark, 'sync_warehouse')}/tables", domain)
    return apply_deliveries(tables, Ingest(spark, root).files, MailTables(spark, root).table("mail_landings"))


# --- CSV interchange and the earlier run's exports ------------------------------


def export_emails_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the emails table as interchange CSV and return what reads back."""
    work = run_dir(spark, "export_emails_csv")
    return C.export_emails(Ingest(spark, root).emails, f"{work}/emails")


def export_users_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write landing users as interchange CSV and return what reads back."""
    work = run_dir(spark, "export_users_csv")
    return C.export_users(Ingest(spark, root).landing_users, f"{work}/users")


class RoundTripError(RuntimeError):
    """Rows read back from interchange files differ from the rows written."""


def export_mbox(spark: SparkSession, root: str) -> DataFrame:
    """Write the mailbox tree as one mbox file per folder and return the manifest."""
    target = run_dir(spark, "export_mbox")
    return materialize(mbox.export_mbox(Ingest(spark, root).files, f"{target}/mail"), f"{target}/manifest")


def export_interchange_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write emails and landing users as CSV; check that both load back unchanged.

    The check counts the copies of every row on both sides, with empty strings
    compared as NULL.
    """
    work = run_dir(spark, "export_interchange_csv")
    ing = Ingest(spark, root)
    # The landing users are derived from what is written here, so the files are parsed once.
    ing.emails = emails = materialize(ing.emails, f"{work}/emails_source")
    users = materialize(ing.landing_users.select("email_address", "user_name", "is_employee"), f"{work}/users_source")
    rows = {}
    for name, df, export in (("emails", emails, C.export_emails), ("users", users, C.export_users)):
        back = export(df, f"{work}/{name}")
        rows[name] = C.rows_loaded_back(df, back)
        if rows[name] is None:
            raise RoundTripError(f"{name} did not load back unchanged")
    return spark.createDataFrame(list(rows.items()), "table_name string, rows bigint")


def _legacy(spark: SparkSession, root: str, kind: str = "emails") -> DataFrame:
    return L.legacy_records(MailTables(spark, root).legacy_exports.where(F.col("kind") == kind))


def load_emails_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed legacy emails; records that do not fit are written to rejects."""
    work = run_dir(spark, "load_emails_csv")
    typed = materialize(L.typed_emails(_legacy(spark, root)), f"{work}/typed")
    L.record_rejects(typed).write.parquet(f"{work}/rejects")
    return L.loaded_emails(typed)


def load_users_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed legacy users; records that do not fit are written to rejects."""
    work = run_dir(spark, "load_users_csv")
    typed = materialize(L.typed_users(_legacy(spark, root, "users")), f"{work}/typed")
    L.record_rejects(typed).write.parquet(f"{work}/rejects")
    return L.loaded_users(typed)


def load_legacy_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load every export into landing emails and users, with per-file totals.

    Records are cut once and written; both typings, the rejects and the
    totals read that one table.
    """
    work = run_dir(spark, "load_legacy_exports")
    exports = MailTables(spark, root).legacy_exports
    records = materialize(L.legacy_records(exports), f"{work}/records")
    emails = L.typed_emails(records)
    users = L.typed_users(records)
    L.loaded_emails(emails).write.parquet(f"{work}/landing_emails")
    L.loaded_users(users).write.parquet(f"{work}/landing_users")
    L.record_rejects(emails).unionByName(L.record_rejects(users)).write.parquet(f"{work}/rejects")
    typed = emails.select("file_name", "reason").unionByName(users.select("file_name", "reason"))
    return L.file_totals(exports, typed)


def merge_legacy_emails(spark: SparkSession, root: str, location: str | None = None, prefix: str | None = None) -> DataFrame:
    """Merge legacy emails into the standing curated emails table.

    An empty table is first filled from the mailbox tree. The merge writes a
    new version (current rows plus legacy keys it lacks) and repoints the
    table, so a rerun merges into the merged table and changes nothing.
    """
    wh = open_warehouse(spark, "merge_legacy_emails", location, prefix)
    wh.add_origin_column()
    table = f"{wh.source}.emails"
    if wh.table(table).isEmpty():
        wh.replace_tables({"emails": Ingest(spark, root).emails.withColumn("origin", F.lit("tree"))})
    legacy = L.loaded_emails(L.typed_emails(_legacy(spark, root)))
    current = wh.table(table).withColumn("origin", F.coalesce("origin", F.lit("tree")))
    wh.replace_tables({"emails": L.merge_legacy(current, legacy)})
    return wh.table(table)


def legacy_current_diff(spark: SparkSession, root: str) -> DataFrame:
    legacy = L.loaded_emails(L.typed_emails(_legacy(spark, root)))
    return L.legacy_current_diff(legacy, T.dedupe_mailbox_copies(Ingest(spark, root).emails))


# --- streaming ---------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, job: str, target: str | None) -> tuple[str, str]:
    """Output and progress of a streaming job: below ``target``, where a later run resumes, or in a new folder."""
    work = target or run_dir(spark, job)
    return f"{work}/out", f"{work}/checkpoint"


def stream_ingest_mail(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest landed files as a stream; the emails table as of the last batch."""
    sink, checkpoint = _stream_dirs(spark, "stream_ingest_mail", target)
    W.ingest_stream(W.mail_file_stream(spark, root), sink, checkpoint)
    return W.current_emails(spark, sink)


def stream_upsert_users(
    spark: SparkSession, root: str, target: str | None = None, files_per_batch: int | None = None, domain: str = DEFAULT_DOMAIN
) -> DataFrame:
    """The user directory, kept current from deliveries of mailbox files read as a stream.

    It starts from the mailbox tree. A changed or removed file takes back the
    names and addresses that only it gave.
    """
    sink, checkpoint = _stream_dirs(spark, "stream_upsert_users", target)
    tables = CurrentTables(spark, f"{sink}/tables", domain)
    if tables.states().isEmpty():
        tables.apply(Ingest(spark, root).files.select("path", F.lit(None).cast("timestamp").alias("at"), "content"))
    landings = W.landing_stream(spark, root, "mail_landings", W.MAIL_LANDINGS_SCHEMA, files_per_batch)
    arrivals = landings.select("path", F.col("landed_at").alias("at"), "content")
    W.run_batches(arrivals, sink, checkpoint, handler=lambda batch, batch_id, sink: tables.apply(batch))
    return tables.users()


def stream_sender_daily_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Messages per sender and UTC day over the streamed emails table.

    Counts follow each path's newest version, so a re-landed file moves its
    count and a late file still counts.
    """
    sink, checkpoint = _stream_dirs(spark, "stream_sender_daily_counts", target)
    W.ingest_stream(W.mail_file_stream(spark, root), sink, checkpoint)
    emails = W.current_emails(spark, sink)
    return emails.groupBy("sender", F.to_date("date").alias("day")).agg(F.count("*").alias("messages"))


def stream_dedupe_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "stream_dedupe_messages", target)
    W.dedupe_stream(W.mail_file_stream(spark, root), sink, checkpoint)
    return W.first_arrivals_table(spark, sink)


def stream_late_arrivals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "stream_late_arrivals", target)
    W.run_batches(W.late_arrivals(W.mail_file_stream(spark, root)), sink, checkpoint, "complete")
    return W.last_batch(spark, sink, "mailbox string, arrivals bigint, late bigint, max_lag_seconds bigint")


def stream_hourly_forwards(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "stream_hourly_forwards", target)
    W.run_batches(W.hourly_forwards(W.mail_file_stream(spark, root)), sink, checkpoint, "complete")
    return W.last_batch(spark, sink, "window_start timestamp, messages bigint, forwards bigint, chains bigint")


# --- identity matching ---------------------------------------------------------------


def identity_matcher(spark: SparkSession, root: str) -> DataFrame:
    """Train the address matcher on reviewed pairs, save it, score held-out pairs."""
    work = run_dir(spark, "identity_matcher")
    return I.matcher_report(MailTables(spark, root).identity_labels, f"{work}/model")


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Directory addresses grouped into persons by the trained matcher.

    ``email_address, user_name, is_employee, person, person_addresses``:
    ``person`` is the least address of the matched group; counting distinct
    persons among internal addresses estimates headcount without relying on
    display names.
    """
    work = run_dir(spark, "identity_clusters")
    model = f"{work}/model"
    I.train_matcher(I.labelled_pairs(MailTables(spark, root).identity_labels).where(~I.held_out()), model)
    users = materialize(Ingest(spark, root).users, f"{work}/users")
    persons = I.person_clusters(users, model, components=G.connected_components)
    sizes = persons.groupBy("person").agg(F.count("*").alias("person_addresses"))
    return users.join(persons, "email_address").join(sizes, "person").select(
        "email_address", "user_name", "is_employee", "person", "person_addresses"
    )
