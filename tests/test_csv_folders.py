"""Test partitioned CSV output against Spark's built-in writer."""

from pathlib import Path

from tests.support import make_table


def test_direct_write_matches_spark_output_without_extra_files(
    spark, output, monkeypatch
):
    monkeypatch.setattr("formbook.sources.output.MAX_CSV_RECORDS", 7)
    # Synthetic values containing CSV special characters.
    values = [
        None,
        "",
        " a ",
        '"',
        ",",
        "\\",
        "a\nb",
        "\r",
        "#",
        "\x00",
        "\U00010400",
        "end\n",
        " ",
        '\\"',
    ]
    records = [
        (value, line, line / 3, value, key)
        for key in ("a.csv", "b", "")
        for line, value in enumerate(values)
    ]
    df = make_table(
        spark,
        records,
        "`a, b` string, line int, third double, last string, file string",
    ).coalesce(1)
    output = output.within("a b#%20")
    output.csv("plain", df.sortWithinPartitions("file", "line"), partition_by=["file"])
    output.csv_folders("direct", df, by="file", order_by="line")

    def read_files(name, pattern):
        return [
            (path.parent.name, path.read_bytes())
            for path in sorted(Path(output.path(name)).glob(pattern))
        ]

    assert read_files("direct", "*/*") == read_files("plain", "*/*.csv") != []
    assert Path(output.path("direct/_SUCCESS")).exists()


def test_nested_partition_directory_names_match_spark(spark, output):
    # Synthetic partition values containing characters that are special in paths.
    leagues = [None, "a", "../up", "20/21", "a b%=:#?*'\"[]{}^\\\n"]
    records = [
        (line, league, season)
        for league in leagues
        for season in (None, 0, 2024)
        for line in (2, 1)
    ]
    df = make_table(spark, records, "line int, league string, season int").coalesce(1)
    output.csv(
        "plain",
        df.sortWithinPartitions("league", "season", "line"),
        partition_by=["league", "season"],
    )
    output.csv_folders("direct", df, by=["league", "season"], order_by="line")

    def read_files(name, pattern):
        return [
            (path.parts[-3:-1], path.read_bytes())
            for path in sorted(Path(output.path(name)).glob(pattern))
        ]

    assert read_files("direct", "*/*/*") == read_files("plain", "*/*/*.csv") != []
