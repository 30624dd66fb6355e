"""Connector options, with secrets resolved lazily from environment variables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, kw_only=True)
class Connection:
    """Connector settings. ``options`` are passed through; ``secrets`` maps option names to environment variables."""

    options: Mapping[str, object] = field(default_factory=dict)
    secrets: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any("password" in option.lower() for option in self.options):
            raise ValueError(
                "Passwords belong under 'secrets', as the name of an environment variable"
            )

    def check_secrets(self) -> None:
        missing = sorted(
            env_var for env_var in self.secrets.values() if env_var not in os.environ
        )
        if missing:
            raise KeyError(f"Environment variables are not set: {', '.join(missing)}")

    def connector_options(self) -> dict[str, str]:
        self.check_secrets()
        non_secret_options = {
            name: _format_option_value(value) for name, value in self.options.items()
        }
        return non_secret_options | {
            option: os.environ[env_var] for option, env_var in self.secrets.items()
        }


def _format_option_value(value: object) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)
