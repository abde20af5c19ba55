"""Extraction rules and stop-word lists: small configuration tables read once on the driver.

Both tables are fixed configuration: they do not grow with the captured data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

@dataclass(frozen=True)
class Rules:
    """Typed view of the rule table, each list in priority order."""

    skip_url: tuple[tuple[int, int, str], ...] = ()  # (priority, rule_id, regex)
    prune_tags: tuple[str, ...] = ()
    prune_roles: tuple[str, ...] = ()
    prune_classes: tuple[str, ...] = ()
    listing: tuple[tuple[int, str, str], ...] = ()  # (priority, tag, class)
    content: tuple[tuple[int, str, str], ...] = ()  # (priority, kind, value)
    large_exclude: tuple[str, ...] = ()
    page_type: tuple[tuple[int, str, str, str], ...] = ()  # (priority, kind, value, target)
    extra: dict = field(default_factory=dict)

    @property
    def skip_patterns(self) -> list[tuple[int, str]]:
        return [(p, v) for p, _, v in self.skip_url]


def load_rules(rules_df: DataFrame) -> Rules:
    rows = rules_df.collect()
    by_set: dict[str, list] = {}
    for r in rows:
        by_set.setdefault(r["rule_set"], []).append(r)
    for v in by_set.values():
        v.sort(key=lambda r: (r["priority"], r["rule_id"]))
    prune = by_set.get("prune", [])
    listing = []
    for r in by_set.get("listing", []):
        tag, _, cls = r["value"].partition(".")
        listing.append((r["priority"], tag.lower(), cls))
    return Rules(
        skip_url=tuple((r["priority"], r["rule_id"], r["value"]) for r in by_set.get("skip_url", [])),
        prune_tags=tuple(r["value"].lower() for r in prune if r["kind"] == "tag"),
        prune_roles=tuple(r["value"] for r in prune if r["kind"] == "role"),
        prune_classes=tuple(r["value"] for r in prune if r["kind"] == "class"),
        listing=tuple(listing),
        content=tuple((r["priority"], r["kind"], r["value"]) for r in by_set.get("content", [])),
        large_exclude=tuple(r["value"].lower() for r in by_set.get("large_exclude", [])),
        page_type=tuple(
            (r["priority"], r["kind"], r["value"] or "", r["target"]) for r in by_set.get("page_type", [])
        ),
    )


@dataclass(frozen=True)
class StopWords:
    phrase: tuple[str, ...]
    fallback: tuple[str, ...]


def load_stop_words(stop_df: DataFrame) -> StopWords:
    rows = stop_df.collect()
    phrase = sorted({r["word"] for r in rows if r["list_name"] == "phrase" and r["word"] is not None})
    fallback = sorted({r["word"] for r in rows if r["list_name"] == "fallback" and r["word"] is not None})
    return StopWords(tuple(phrase), tuple(fallback))
