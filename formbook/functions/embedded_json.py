"""Parse the JSON embedded in the scripts of league and team pages.

Spark extracts and unescapes the payload, so only that text is sent to Python. Parsing happens in Python
because Spark's JSON functions accept trailing content and don't distinguish ``5`` from ``"5"``.
"""

import json
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript assignments containing the payloads. The teams payload is single-line; the matches payload may span lines.
TEAMS_ASSIGNMENT = r"(?U)var\s+teamsData\s+=\s+JSON\.parse\('([^\n]*)'\)"
MATCHES_ASSIGNMENT = r"(?Us)var\s+datesData\s*=\s*JSON\.parse\('(.*)'\)"

# Also match HTML comments so that commented-out scripts are skipped.
_SCRIPT_BODY = r"""(?isx)
    <!-- .*? (?:-->|\z)
    | <script(?=[\s/>]) (?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>])*+ >? (.*?) (?:</script\s*>|\z)
"""


def extract_teams(html: Column | str) -> Column:
    """Extract a map of team key to untrimmed title from a league page, or null if there is no valid JSON object."""
    return F.arrow_udf(_parse_team_titles, "map<string,string>")(
        _extract_payload(html, TEAMS_ASSIGNMENT)
    )


def extract_match_ids(html: Column | str) -> Column:
    """Extract a team page's match ids in order (null for missing ids), or null if there is no valid JSON array."""
    return F.arrow_udf(_parse_entry_ids, "array<string>")(
        _extract_payload(html, MATCHES_ASSIGNMENT)
    )


def unescape_hex(text: Column) -> Column:
    r"""Decode each ``\xNN`` escape by parsing it as the JSON escape ``\u00NN``."""
    escaped = F.regexp_replace(text, r"\\(?!x\p{XDigit}{2})", r"\\x5C")
    escaped = F.replace(escaped, F.lit('"'), F.lit(r"\x22"))
    json_array = F.concat(
        F.lit('["'), F.replace(escaped, F.lit(r"\x"), F.lit(r"\u00")), F.lit('"]')
    )
    return F.get(
        F.from_json(json_array, "array<string>", {"allowUnquotedControlChars": "true"}),
        0,
    )


def _extract_payload(html: Column | str, pattern: str) -> Column:
    scripts = F.regexp_extract_all(html, F.lit(_SCRIPT_BODY), 1)
    first_script = F.get(F.filter(scripts, lambda script: script.rlike(pattern)), 0)
    return unescape_hex(F.regexp_extract(first_script, pattern, 1))


def _parse_team_titles(payloads: pa.Array) -> pa.Array:
    def get_titles(teams: Any) -> dict[str, str] | None:
        if not isinstance(teams, dict):
            return None
        return {
            _sanitize_surrogates(key): _get_field_as_string(team, "title", (str,)) or ""
            for key, team in teams.items()
        }

    return pa.array(
        [get_titles(_try_parse_json(text)) for text in payloads.to_pylist()],
        pa.map_(pa.string(), pa.string()),
    )


def _parse_entry_ids(payloads: pa.Array) -> pa.Array:
    def get_ids(entries: Any) -> list[str | None] | None:
        if not isinstance(entries, list):
            return None
        return [_get_field_as_string(entry, "id", (str, int)) for entry in entries]

    return pa.array(
        [get_ids(_try_parse_json(text)) for text in payloads.to_pylist()],
        pa.list_(pa.string()),
    )


def _try_parse_json(text: str | None) -> Any:
    try:
        return json.loads(text or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _get_field_as_string(
    obj: Any, name: str, allowed_types: tuple[type, ...]
) -> str | None:
    value = obj.get(name) if isinstance(obj, dict) else None
    return _sanitize_surrogates(str(value)) if type(value) in allowed_types else None


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text.encode("utf-8", "replace").decode("utf-8")
