"""Pipeline run configuration, loaded from a TOML file."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path

from skyledger.operators.backlog import BATCH_SIZE
from skyledger.sources.text_model import CallPolicy, ChatEndpoint, TextModel
from skyledger.window import DEFAULT_WINDOW, DateWindow

_SECTIONS = {
    "window": DateWindow,
    "text_model": ChatEndpoint,
    "call_policy": CallPolicy,
}


@dataclass(frozen=True, kw_only=True)
class RunConfig:
    """Input and output locations, publish window and narrative model for a pipeline run.

    Source files come from ``archive_url``, and the station and element lists from the CSV files
    in ``lists_dir``. Either one falls back to the input tables in ``data_dir`` when unset.
    ``layouts_file`` overrides the packaged file layouts, and ``suite_file`` the default data
    tests. Without a ``text_model``, narratives are generated from the template.
    """

    landing_dir: str
    warehouse_dir: str
    data_dir: str | None = None
    archive_url: str | None = None
    lists_dir: str | None = None
    window: DateWindow = DEFAULT_WINDOW
    layouts_file: str | None = None
    suite_file: str | None = None
    stop_on_failed_tests: bool = False
    text_model: TextModel | None = None
    call_policy: CallPolicy = CallPolicy()
    batch_size: int = BATCH_SIZE

    def __post_init__(self) -> None:
        if not self.data_dir and not (self.archive_url and self.lists_dir):
            raise ValueError(
                "a run needs data_dir, or else both archive_url and lists_dir"
            )


def load_config(path: str) -> RunConfig:
    """Load a run configuration. Unknown keys raise an error so that typos are not silently ignored."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    sections = {
        name: section_cls(**settings[name])
        for name, section_cls in _SECTIONS.items()
        if name in settings
    }
    return RunConfig(**(settings | sections))
