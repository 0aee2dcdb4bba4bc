"""Clinical statements of a CCD, wherever they are nested.

Problems, results, drugs and encounters stand in acts, organizers and entry
relationships of any depth, which no fixed schema of ``from_xml`` can hold.  So
a document's tree is walked here, over Arrow batches.
"""

from __future__ import annotations

import sys
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Executors receive this module's code with the task, so it needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = ("kind", "id", "status", "start", "end", "at", "flag", "coding")
STATEMENT = (
    "struct<kind: string, id: string, status: string, start: string, end: string, at: string, flag: string, "
    "coding: array<struct<code: string, display: string, system: string>>>"
)


def _find(node: ElementTree.Element | None, *path: str) -> ElementTree.Element | None:
    for name in path:
        node = None if node is None else node.find(f"{{*}}{name}")
    return node


def _get(node: ElementTree.Element | None, attribute: str) -> str | None:
    return None if node is None else node.get(attribute) or None


def _codings(code: ElementTree.Element | None) -> list[dict]:
    """A code and its translations."""
    found = [] if code is None else [code, *code.findall("{*}translation")]
    return [{"code": _get(c, "code"), "display": _get(c, "displayName"), "system": c.get("codeSystem") and f"urn:oid:{c.get('codeSystem')}"}
            for c in found if c.get("code")]


def statements(content: bytes | None) -> list[dict]:
    """Every statement of a document in document order; an unreadable one has none."""
    try:
        body = _find(ElementTree.fromstring(content or b""), "component", "structuredBody")
    except ElementTree.ParseError:
        return []
    found: list[dict] = []
    waiting = [] if body is None else [(body, False)]
    while waiting:
        node, in_act = waiting.pop()
        kind = node.tag.rpartition("}")[2]
        made = None
        if kind == "observation" and in_act:
            made = {"kind": "Condition", "coding": _codings(_find(node, "value"))}
        elif kind == "observation":
            made = {"kind": "Observation", "coding": _codings(_find(node, "code")), "status": _get(_find(node, "statusCode"), "code"),
                    "at": _get(_find(node, "effectiveTime"), "value"), "flag": _get(_find(node, "interpretationCode"), "code")}
        elif kind == "substanceAdministration":
            made = {"kind": "Medication", "coding": _codings(_find(node, "consumable", "manufacturedProduct", "manufacturedMaterial", "code"))}
        elif kind == "encounter":
            made = {"kind": "Encounter", "coding": _codings(_find(node, "code")), "id": _get(_find(node, "id"), "extension"),
                    "start": _get(_find(node, "effectiveTime", "low"), "value"), "end": _get(_find(node, "effectiveTime", "high"), "value")}
        if made and (made["coding"] or kind == "encounter"):
            found.append(made)
        waiting += [(child, in_act or kind == "act") for child in reversed(node)]
    return found


def ccd_statements(content: str) -> Column:
    """The statements of the documents in column ``content``."""

    @F.pandas_udf(f"array<{STATEMENT}>")
    def read(documents: pd.Series) -> pd.Series:
        return documents.map(lambda c: [{name: s.get(name) for name in FIELDS} for s in statements(c)])

    return read(content)
