"""Read and write the team id map as JSON with three views: ``classes``, ``id_to_team`` and ``team_to_id``.

The map is sharded by id range, one JSON object per file, so that no task holds the whole map. Up to
`TEAMS_PER_FILE` teams fit in a single file; each additional shard stores its class offset in ``first_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.sources.files import require_path
from formbook.sources.output import Output

TEAMS_PER_FILE = 50_000
_TEAM_MAP_SCHEMA = "classes array<string>, id_to_team map<string,string>, team_to_id map<string,bigint>"


def write_team_map(
    team_ids: DataFrame,
    output: Output,
    name: str = "team_map",
    teams_per_file: int = TEAMS_PER_FILE,
) -> str:
    """Save ``team`` and ``team_id`` and return the map's path."""
    path = output.claim(name)
    (
        team_ids.groupBy(F.expr(f"team_id DIV {teams_per_file}"))
        .agg(F.sort_array(F.collect_list(F.struct("team_id", "team"))).alias("entries"))
        .select(
            F.col("entries.team").alias("classes"),
            F.map_from_entries("entries").alias("id_to_team"),
            F.map_from_arrays("entries.team", "entries.team_id").alias("team_to_id"),
            F.expr("nullif(entries[0].team_id, 0) AS first_id"),
        )
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 1)
        .json(path)
    )
    return path


def read_team_map(spark: SparkSession, path: str) -> DataFrame:
    """Load ``team`` and ``team_id``. Reading fails on a file whose three views disagree."""
    require_path(spark, path, "team id map")
    map_df = spark.read.json(
        str(path), schema=_TEAM_MAP_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    pairs_template = "sort_array(CAST(arrays_zip({}, {}) AS array<struct<team_id:bigint,team:string>>))"
    by_id = F.expr(
        pairs_template.format("map_keys(id_to_team)", "map_values(id_to_team)")
    )
    by_team = F.expr(
        pairs_template.format("map_values(team_to_id)", "map_keys(team_to_id)")
    )
    is_consistent = (by_id == by_team) & (by_id["team"] == F.col("classes"))
    validated = F.when(is_consistent, F.col("team_to_id")).otherwise(
        F.raise_error(F.lit(f"views disagree in {path}"))
    )
    return map_df.select(F.explode(validated).alias("team", "team_id"))
