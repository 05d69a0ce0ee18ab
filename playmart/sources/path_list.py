"""JSONPaths mapping for the event load: the nth path locates the nth staging column in a log record."""

from __future__ import annotations

import json
import logging
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playmart.storage.filesystem import FileSystem

log = logging.getLogger(__name__)

_JSON_PATH_PATTERN = re.compile(
    r"""\$(?:\['(.*?)'\]|\["(.*?)"\]|\.(\w+))((?:\['[^']*'\]|\[\d+\]|\.\w+)*)""",
    re.DOTALL,
)


@dataclass(frozen=True)
class JsonPath:
    """A top-level key and an optional nested path into its value."""

    key: str
    steps: str = ""


def parse_path(path: str | None) -> JsonPath | None:
    """Parse ``$['key']`` or ``$.key``, plus any ``['key']``, ``.key`` or ``[0]`` steps. Return None if invalid."""
    match = _JSON_PATH_PATTERN.fullmatch(path or "")
    if not match:
        log.warning("%r is not a JSON path; its column is loaded as null", path)
        return None
    *keys, steps = match.groups()
    return JsonPath(next(key for key in keys if key is not None), steps)


def read_path_list(spark: SparkSession, location: str) -> list[str]:
    """Read the paths from a ``{"jsonpaths": [...]}`` document."""
    return json.loads(FileSystem(spark, location).read_text(location))["jsonpaths"]
