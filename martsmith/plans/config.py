"""Data mart configuration: feeds, targets and their storage locations.

The whole configuration is validated on load, so an error fails the run before anything is written.
"""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from martsmith.sources import (
    ConnectorSource,
    DelimitedSource,
    ExportedDatabaseSource,
    JdbcSource,
    Source,
)
from martsmith.storage.exports import DelimitedExport
from martsmith.storage.suppression import ErasureRule
from martsmith.storage.upkeep import Upkeep
from martsmith.storage.warehouse import (
    CatalogWarehouse,
    ConnectorWarehouse,
    JdbcWarehouse,
    ParquetWarehouse,
    Warehouse,
)

_SOURCE_KINDS = {
    "jdbc": JdbcSource,
    "exported_database": ExportedDatabaseSource,
    "delimited": DelimitedSource,
    "connector": ConnectorSource,
}
_WAREHOUSE_KINDS = {
    "catalog": CatalogWarehouse,
    "parquet": ParquetWarehouse,
    "jdbc": JdbcWarehouse,
    "connector": ConnectorWarehouse,
}
_KEY_KINDS = ("unique", "dense", "stable")
_NAMED_SECTIONS = ("feeds", "targets", "checks", "erasure", "exports", "upkeep")


class ConfigError(ValueError):
    """The configuration is incomplete or inconsistent."""


@dataclass(frozen=True, kw_only=True)
class JsonColumn:
    """The names of the columns holding each document's JSON ``text`` and its unique ``key``."""

    key: str
    text: str


@dataclass(frozen=True, kw_only=True)
class Feed:
    """A source, with the nested fields to ``promote`` and the columns to ``drop`` before it is staged.

    With ``child_tables``, documents are normalized, and a target can read the array ``tags`` as ``<feed>__tags``.
    """

    source: Source
    promote: Mapping[str, str] = field(default_factory=dict)
    drop: Sequence[str] = ()
    keep_history: bool = False
    allow_empty: bool = False
    child_tables: JsonColumn | None = None

    def __post_init__(self) -> None:
        if self.child_tables and self.keep_history:
            raise ValueError("child tables keep no history")


@dataclass(frozen=True, kw_only=True)
class SurrogateKey:
    """A surrogate key ``column``: ``unique``, ``dense`` (ordered by ``over``) or ``stable`` (a hash of ``over``)."""

    column: str
    kind: str = "unique"
    over: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.kind not in _KEY_KINDS:
            raise ValueError(
                f"a key's kind must be one of {_KEY_KINDS}, not {self.kind!r}"
            )


@dataclass(frozen=True, kw_only=True)
class KeyLookup:
    """Look up the key of the ``dimension`` row whose ``member`` equals ``column``; ``flag`` indicates a match."""

    dimension: str
    column: str
    member: str
    flag: str


@dataclass(frozen=True, kw_only=True)
class Target:
    """A mart ``table`` that is rebuilt from staged ``sources``.

    It is defined by ``query``, SQL in which each source is a view, or by ``builder``, the ``module:function`` name of
    a function that takes the sources as DataFrames. ``ansi = false`` supports SQL written for Spark 2 or 3, where an
    invalid cast returns null. The load report counts the distinct values of ``consumer_column``. Sources listed in
    ``with_history`` expose all their load dates in a merged schema; the others expose only the effective snapshot.
    """

    table: str
    sources: Sequence[str]
    query: str | None = None
    builder: str | None = None
    ansi: bool | None = None
    key: SurrogateKey | None = None
    lookups: Sequence[KeyLookup] = ()
    consumer_column: str | None = None
    with_history: Sequence[str] = ()

    def __post_init__(self) -> None:
        if (self.query is None) == (self.builder is None):
            raise ValueError("a target needs either a query or a builder")
        if not set(self.with_history) <= set(self.sources):
            raise ValueError("with_history may only name the target's sources")


@dataclass(frozen=True, kw_only=True)
class QualityCheck:
    """A data quality check on a target. If it fails and ``blocks`` is set, all published tables are left unchanged.

    ``condition`` is a SQL predicate that must be true for every row, ``unique`` lists columns that must form a unique
    key, and ``min_rows`` is the minimum row count.
    """

    condition: str | None = None
    unique: Sequence[str] = ()
    min_rows: int | None = None
    blocks: bool = True

    def __post_init__(self) -> None:
        if [
            self.condition is not None,
            bool(self.unique),
            self.min_rows is not None,
        ].count(True) != 1:
            raise ValueError(
                "a check needs exactly one of condition, unique and min_rows"
            )


@dataclass(frozen=True, kw_only=True)
class ColocationConfig:
    """A ``fact`` target and a ``dimension`` that it looks up, stored under ``root`` with the same ``buckets``.

    Maintenance compacts appended loads until their fact files approach ``file_bytes``.
    """

    root: str
    dimension: str
    fact: str
    buckets: int
    file_bytes: int = Upkeep.file_bytes

    def __post_init__(self) -> None:
        if self.buckets < 1:
            raise ValueError("there must be at least one bucket")


@dataclass(frozen=True, kw_only=True)
class Config:
    """Mart configuration. ``stage`` and ``load`` list the feeds and targets to process; an empty list selects none.

    ``exports`` and ``upkeep`` are keyed by feed name, and ``erasure`` by feed or target name.
    """

    staging_root: str
    warehouse: Warehouse | None = None
    feeds: Mapping[str, Feed] = field(default_factory=dict)
    targets: Mapping[str, Target] = field(default_factory=dict)
    checks: Mapping[str, Mapping[str, QualityCheck]] = field(default_factory=dict)
    colocation: ColocationConfig | None = None
    erasure: Mapping[str, ErasureRule] = field(default_factory=dict)
    exports: Mapping[str, DelimitedExport] = field(default_factory=dict)
    upkeep: Mapping[str, Upkeep] = field(default_factory=dict)
    stage: Sequence[str] = ()
    load: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in [*self.feeds, *self.targets]:
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
                raise ConfigError(
                    f"{name!r} names a folder and a view, so it must be a plain identifier"
                )
        _require_defined("stage", self.stage, self.feeds)
        _require_defined("load", self.load, self.targets)
        _require_defined("checks", self.checks, self.targets)
        _require_defined("erasure", self.erasure, [*self.feeds, *self.targets])
        _require_defined("exports", self.exports, self.feeds)
        _require_defined("upkeep", self.upkeep, self.feeds)
        if self.colocation:
            _require_defined("the colocation", [self.colocation.fact], self.targets)
            lookup_dimensions = [
                lookup.dimension
                for lookup in self.targets[self.colocation.fact].lookups
            ]
            _require_defined(
                "the colocation as a look-up of its fact",
                [self.colocation.dimension],
                lookup_dimensions,
            )
        child_prefixes = tuple(
            f"{name}__" for name, feed in self.feeds.items() if feed.child_tables
        )
        if any(name.startswith(child_prefixes) for name in self.feeds):
            raise ConfigError(
                f"Names that begin with {' or '.join(child_prefixes)} are taken by child tables"
            )
        if any(f"{name}__" in child_prefixes for name in self.erasure):
            raise ConfigError(
                "An erasure rule would not reach the child tables of its feed"
            )
        keyed_targets = {name for name, target in self.targets.items() if target.key}
        for name in self.load:
            target = self.targets[name]
            sources = [
                source
                for source in target.sources
                if not source.startswith(child_prefixes)
            ]
            _require_defined(f"the sources of {name}", sources, self.feeds)
            _require_defined(
                f"the look-ups of {name}",
                {lookup.dimension for lookup in target.lookups},
                keyed_targets,
            )
        if self.load and self.warehouse is None:
            raise ConfigError("There are targets to load but no warehouse")

    def covering(
        self, *, stage: Sequence[str] = (), load: Sequence[str] = ()
    ) -> "Config":
        """Return a copy of this configuration with the given ``stage`` and ``load`` lists."""
        return replace(self, stage=stage, load=load)

    def check_secrets(self) -> None:
        """Raise if a secret required by the selected feeds or targets is missing from the environment."""
        for name in self.stage:
            self.feeds[name].source.check_secrets()
        if self.load:
            self.warehouse.check_secrets()


def load_config(*paths: str | Path, **variables: str) -> Config:
    """Load TOML or YAML files. Later files override earlier ones, with named sections merged entry by entry."""
    merged: dict[str, Any] = {}
    for path in paths:
        for section, value in _read_file(Path(path)).items():
            merged[section] = (
                merged.get(section, {}) | (value or {})
                if section in _NAMED_SECTIONS
                else value
            )
    return parse_config(merged, **variables)


def parse_config(settings: Mapping[str, Any], **variables: str) -> Config:
    """Build a configuration from a mapping, substituting ``variables`` for ``${name}`` in its string values."""
    settings = _substitute_variables(settings, variables)
    sections = {
        "stage": settings.get("stage") or (),
        "load": settings.get("load") or (),
        "feeds": {
            name: _parse_feed(name, spec)
            for name, spec in (settings.get("feeds") or {}).items()
        },
        "targets": {
            name: _parse_target(name, spec)
            for name, spec in (settings.get("targets") or {}).items()
        },
        "checks": {
            name: _parse_target_checks(name, specs)
            for name, specs in (settings.get("checks") or {}).items()
        },
    }
    for section, cls in {
        "erasure": ErasureRule,
        "exports": DelimitedExport,
        "upkeep": Upkeep,
    }.items():
        specs = settings.get(section) or {}
        sections[section] = {
            name: _instantiate(f"{section}.{name}", cls, spec)
            for name, spec in specs.items()
        }
    if "colocation" in settings:
        sections["colocation"] = _instantiate(
            "the colocation", ColocationConfig, settings["colocation"]
        )
    if "warehouse" in settings:
        sections["warehouse"] = _instantiate_by_kind(
            "the warehouse", _WAREHOUSE_KINDS, settings["warehouse"]
        )
    return _instantiate("the configuration", Config, settings | sections)


def _parse_feed(name: str, spec: dict) -> Feed:
    source = _instantiate_by_kind(
        f"the source of feed {name}", _SOURCE_KINDS, spec.get("source", {})
    )
    json_column = (
        _instantiate(f"the child tables of {name}", JsonColumn, spec["child_tables"])
        if "child_tables" in spec
        else None
    )
    return _instantiate(
        f"feed {name}", Feed, spec | {"source": source, "child_tables": json_column}
    )


def _parse_target(name: str, spec: dict) -> Target:
    key = (
        _instantiate(f"the key of {name}", SurrogateKey, spec["key"])
        if "key" in spec
        else None
    )
    lookups = [
        _instantiate(f"a look-up of {name}", KeyLookup, entry)
        for entry in spec.get("lookups", ())
    ]
    return _instantiate(
        f"target {name}", Target, spec | {"key": key, "lookups": lookups}
    )


def _parse_target_checks(target: str, specs: dict) -> dict[str, QualityCheck]:
    return {
        name: _instantiate(f"check {name} of {target}", QualityCheck, spec)
        for name, spec in specs.items()
    }


def _instantiate_by_kind(context: str, registry: Mapping[str, type], spec: dict) -> Any:
    if spec.get("kind") not in registry:
        raise ConfigError(f"The kind of {context} must be one of {', '.join(registry)}")
    return _instantiate(
        context,
        registry[spec["kind"]],
        {name: value for name, value in spec.items() if name != "kind"},
    )


def _instantiate(context: str, cls: type, fields: dict) -> Any:
    try:
        return cls(**fields)
    except (TypeError, ValueError) as exc:
        raise ConfigError(f"In {context}: {exc}") from exc


def _require_defined(context: str, names: Any, defined: Any) -> None:
    undefined = [name for name in names if name not in defined]
    if undefined:
        raise ConfigError(
            f"Not defined, but named in {context}: {', '.join(undefined)}"
        )
    if len(set(names)) < len(names):
        raise ConfigError(f"A name is listed twice in {context}")


def _substitute_variables(value: Any, variables: Mapping[str, str]) -> Any:
    def resolve_variable(match: re.Match) -> str:
        if match[1] not in variables:
            raise ConfigError(f"No value was given for {match[0]}")
        return str(variables[match[1]])

    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", resolve_variable, value)
    if isinstance(value, Mapping):
        return {
            name: _substitute_variables(item, variables) for name, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_variables(item, variables) for item in value]
    return value


def _read_file(path: Path) -> dict:
    text = path.read_text(encoding="utf-8")
    if path.suffix not in (".yml", ".yaml"):
        return tomllib.loads(text)
    try:
        import yaml
    except ImportError as exc:
        raise ConfigError(
            f"Reading {path.name} needs PyYAML; TOML works without it"
        ) from exc
    return yaml.safe_load(text) or {}
