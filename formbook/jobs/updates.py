"""Incrementally update the match and form tables with new, late-arriving and corrected matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.errors import InputError, require_columns
from formbook.operators.dedupe import deduplicate_by_key, completeness
from formbook.operators.form import FormSettings, rolling_form
from formbook.operators.lookup import Lookup
from formbook.operators.sides import fill_missing_team_names
from formbook.runtime import materialize, run_concurrently
from formbook.schema import TEAM_STATS
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.output import Output

STORED_FORM = FormSettings(stats=(*TEAM_STATS, "win_rate"))
FORM_COLUMNS = (
    "match_id",
    "is_home",
    "team",
    *STORED_FORM.mean_columns,
    STORED_FORM.played,
)
# Per-side columns denormalized into the form table, so a team's history can be read without the match table.
SIDE_COLUMNS = (
    "match_id",
    "is_home",
    "team",
    *TEAM_STATS,
    "chances",
    "win_flag",
    "update_id",
)


def match_store(output: Output) -> KeyedTable:
    """Return the match table. ``update_id`` identifies each row's source update and is null for archive rows."""
    return KeyedTable(output.within("matches"), ["match_id"])


def form_store(output: Output) -> KeyedTable:
    """Return the per-side form table, keyed by team. Its version is the match table version it was computed from."""
    return KeyedTable(output.within("form"), ["team", "match_id", "is_home"])


def store_archive(
    archive: DataFrame, output: Output, source: str | None = None
) -> None:
    """Initialize the match table from `archive` if it does not exist yet.

    `source` is the `fingerprint` of the input files. Raises `InputError` if the table was initialized from other files.
    """
    store = match_store(output)
    if store.version() is None:
        output.json("source.json", {"source": source})
        store.commit(
            archive.withColumn("update_id", F.lit(None).cast("bigint")), version=0
        )
    elif (stored_source := output.read_json("source.json")["source"]) != source:
        raise InputError(
            f"{output.folder} was started from {stored_source}, not from {source}; choose another folder"
        )


def upsert_matches(updates: DataFrame, output: Output) -> DataFrame:
    """Upsert full rows into the match table and return the updated table.

    Keeps the most complete version of each match. Ties go to the existing row and then to the earliest
    update, so the upsert is idempotent. Only changed rows are committed. Replaced and rejected versions
    are written to ``audit``, and the counts to ``report.json``.
    """
    store = match_store(output)
    target = store.read()
    version = store.version() + 1
    require_columns(updates, target.columns, "the update feed")
    incoming = updates.select(*target.columns).distinct()
    existing = store.read_keys(incoming.select("match_id").distinct())
    candidates = materialize(
        existing.withColumn("is_stored", F.lit(True))
        .unionByName(incoming.withColumn("is_stored", F.lit(False)))
        .withColumn("completeness", completeness())
    )
    order_by = [-F.col("completeness"), ~F.col("is_stored"), F.col("update_id")]
    deduplicated = materialize(
        deduplicate_by_key(
            candidates, ["match_id"], order_by, F.max("is_stored").alias("was_known")
        )
    )
    changes = deduplicated.filter("NOT is_stored")

    # Write the audit before committing: if the job fails in between, a retry rewrites the same audit.
    n_rows_before, (n_inserted, n_replaced), _ = run_concurrently(
        output.spark,
        store.count,
        changes.selectExpr("count_if(NOT was_known)", "count_if(was_known)").first,
        lambda: output.within("audit").parquet(
            f"version={version}", _get_discarded_versions(candidates, deduplicated)
        ),
    )
    store.commit(changes.select(*target.columns), version, n_added=n_inserted)
    output.report(
        {
            "version": version,
            "inserted": n_inserted,
            "replaced": n_replaced,
            "untouched": n_rows_before - n_replaced,
        }
    )
    return store.read()


def refresh_form(output: Output) -> DataFrame:
    """Refresh the form table to the match table's current version and return it.

    The first run computes the full table. Later runs recompute only teams with changed matches and write
    only the rows that differ.
    """
    matches = match_store(output)
    form = form_store(output)
    target_version = matches.version()
    form_version = form.version()
    if form_version is None:
        form.commit(
            _with_rolling_form(_build_side_rows(matches.read())), target_version
        )
    elif form_version < target_version:
        changed_matches = matches.changes_after(form_version)
        changed_ids = Lookup.compute(
            changed_matches.select("match_id").distinct(), ["match_id"]
        )
        stale_form = materialize(
            form.read_keys(get_changed_teams(output, form_version))
        )
        incoming = materialize(_build_side_rows(changed_matches))
        replaced_keys = changed_ids.attach(stale_form, "inner").select(*form.key)
        deleted_keys = replaced_keys.subtract(incoming.select(*form.key))
        retained = changed_ids.attach(stale_form, "anti")
        form.commit(
            _compute_changed_form(
                retained if changed_ids.is_small else materialize(retained), incoming
            ),
            target_version,
            removed=deleted_keys,
        )
    return form.read().select(*FORM_COLUMNS)


def get_changed_teams(output: Output, after_version: int) -> DataFrame:
    """Return the distinct teams in matches changed since `after_version`, including those in replaced rows."""
    matches = match_store(output)
    changed_matches = matches.changes_after(after_version)
    audit_paths = [
        output.path(f"audit/version={version + 1}")
        for version in range(after_version, matches.version())
    ]
    if audit_paths:
        replaced_matches = output.spark.read.parquet(*audit_paths).filter(
            "outcome = 'replaced'"
        )
        changed_matches = changed_matches.unionByName(
            replaced_matches.select(changed_matches.columns)
        )
    return fill_missing_team_names(changed_matches).select("team").distinct()


def _build_side_rows(matches: DataFrame) -> DataFrame:
    return fill_missing_team_names(matches, ["update_id"]).select(*SIDE_COLUMNS)


def _with_rolling_form(sides: DataFrame, *extra_columns: str) -> DataFrame:
    return rolling_form(sides, STORED_FORM).select(
        *dict.fromkeys([*SIDE_COLUMNS, *FORM_COLUMNS]), *extra_columns
    )


def _compute_changed_form(retained: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return form rows for the `incoming` sides and for the `retained` rows whose form has changed.

    Retained rows carry their stored form through the window, which avoids a join to compare old and new values.
    """
    form = F.struct(*STORED_FORM.mean_columns, STORED_FORM.played)
    sides = retained.select(*SIDE_COLUMNS, form.alias("stored")).unionByName(
        incoming, allowMissingColumns=True
    )
    return (
        _with_rolling_form(sides, "stored")
        .filter(~form.eqNullSafe(F.col("stored")))
        .drop("stored")
    )


def _get_discarded_versions(
    candidates: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    retained = deduplicated.selectExpr(
        "match_id", "update_id AS kept_update_id", "completeness AS kept_completeness"
    )
    return (
        Lookup.of(retained, ["match_id"])
        .attach(candidates, "inner")
        .filter("NOT update_id <=> kept_update_id")
        .withColumn("outcome", F.expr("if(is_stored, 'replaced', 'rejected')"))
        .drop("is_stored")
    )
