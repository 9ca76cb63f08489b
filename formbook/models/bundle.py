"""Save a model and its preprocessing as one folder: a Parquet table per fitted lookup, and ``model.json``."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from formbook.errors import InputError
from formbook.operators.lookup import Lookup
from formbook.runtime import run_concurrently
from formbook.sources.output import Output
from formbook.sources.tables import read_parquet

METADATA_FILE = "model.json"


def save_bundle(
    output: Output, kind: str, parts: Mapping[str, Lookup], **metadata: Any
) -> None:
    """Save a model's fitted lookups and metadata.

    The metadata is invalidated first and written last, so a partially saved model cannot be loaded.
    """
    invalidate_bundle(output)
    run_concurrently(
        output.spark,
        *[partial(output.parquet, name, part.table) for name, part in parts.items()],
    )
    output.json(
        METADATA_FILE,
        {
            "kind": kind,
            "parts": {name: part.on for name, part in parts.items()},
            **metadata,
        },
    )


def invalidate_bundle(output: Output) -> None:
    """Mark the folder as holding no usable model."""
    output.json(METADATA_FILE, {"kind": None})


def load_bundle(output: Output, kind: str) -> tuple[dict[str, Lookup], dict[str, Any]]:
    """Load the fitted lookups and metadata of a saved model."""
    metadata = output.read_json(METADATA_FILE)
    if metadata["kind"] != kind:
        raise InputError(f"{output.folder} holds no finished {kind} model")

    def load_part(name: str) -> Lookup:
        return Lookup.of(
            read_parquet(output.spark, output.path(name)), metadata["parts"][name]
        )

    parts = run_concurrently(
        output.spark, *[partial(load_part, name) for name in metadata["parts"]]
    )
    return dict(zip(metadata["parts"], parts)), metadata
