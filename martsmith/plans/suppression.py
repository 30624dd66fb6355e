"""Apply the suppression list of erased consumers to every staging run, mart load and export."""

from dataclasses import replace

from pyspark.sql import DataFrame

from martsmith.operators.keys import UNKNOWN_KEY
from martsmith.plans.config import Config
from martsmith.storage.suppression import Erased, ErasureRule, SuppressionList


def contains_erased_consumers(df: DataFrame, config: Config, name: str) -> bool:
    """Return whether the feed or target ``name`` has an erasure rule and ``df`` contains a suppressed consumer."""
    erased_ids = _erased(df, config, name)
    return (
        erased_ids is not None
        and not erased_ids.among(df, config.erasure[name].column).isEmpty()
    )


def apply_erasure_rule(df: DataFrame, config: Config, name: str) -> DataFrame:
    """Apply a feed's or target's erasure rule. Return ``df`` unchanged if there is no rule or no suppression list.

    Rows of suppressed consumers are dropped. With ``keep_rows``, their id and all keys looked up by it are cleared
    instead.
    """
    erased_ids = _erased(df, config, name)
    return (
        erased_ids.removed_from(df, _resolve_erasure_rule(config, name))
        if erased_ids
        else df
    )


def _erased(df: DataFrame, config: Config, name: str) -> Erased | None:
    return (
        SuppressionList.of(df.sparkSession, config.staging_root).now()
        if name in config.erasure
        else None
    )


def _resolve_erasure_rule(config: Config, name: str) -> ErasureRule:
    rule, lookup_resets = config.erasure[name], {}
    for lookup in config.targets[name].lookups if name in config.targets else ():
        if lookup.column == rule.column:
            lookup_resets |= {
                lookup.flag: False,
                config.targets[lookup.dimension].key.column: UNKNOWN_KEY,
            }
    return replace(rule, resets={**lookup_resets, **rule.resets})
