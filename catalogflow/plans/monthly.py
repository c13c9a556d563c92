"""Orchestrate the end-to-end monthly pipeline, running only the stages whose outputs are stale.

Each output is stored with a fingerprint of its stage's dependencies: input files, settings and the exact directories
written by upstream stages. After an interruption, a refetch or a rule change, only the affected stages are rerun.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH, PROFILE_COLUMNS
from catalogflow.functions.html_tables import Selector
from catalogflow.operators import catalogue
from catalogflow.operators.balance import KeyCounts
from catalogflow.operators.flags import Flags
from catalogflow.operators.info_pages import INFO_TABLE_CLASS
from catalogflow.operators.ranking_pages import RANKING_TABLE_CLASS
from catalogflow.operators.recalc import RECALCULATED_COLUMNS, RecalcRule, recalculate
from catalogflow.operators.rules import as_rule
from catalogflow.plans.defaults import NEXT_RUN_INTERVAL, NEXT_RUN_MONTH, RUN_MONTH
from catalogflow.plans.ingest import store_info, store_rankings
from catalogflow.plans.month import OLD_SOURCES, Refresh, Rules
from catalogflow.plans.resume import PAGES_PER_BATCH, ResumableInfoIngest
from catalogflow.plans.revisions import Revision, Revisions
from catalogflow.session import concurrently
from catalogflow.sources.archives import info_from_csv, rankings_from_csv
from catalogflow.sources.csv_tables import csv_fingerprint
from catalogflow.sources.fingerprints import Source, fingerprint
from catalogflow.sources.inputs import table_source
from catalogflow.sources.manifests import MissingOutputError, Part
from catalogflow.workspace import output_folder

log = logging.getLogger(__name__)

# Stages in execution order, with the tables each must write to be complete. The first table is its primary output.
STAGE_OUTPUTS = {
    "ranking": ("ranking", "ranking_quarantine"),
    "info": ("info", "info_quarantine"),
    "join": ("joined",),
    "recalc": ("enriched",),
    "automerge": ("automerged", "taxonomy_updated"),
    "fusion": ("labelled", "labelled_csv"),
}
STAGES = tuple(STAGE_OUTPUTS)
# Alternative sources for a disabled ingest stage: a raw CSV reader and a fallback history table.
CSV_OVERRIDES = {
    "ranking": (rankings_from_csv, "ranking_rows"),
    "info": (info_from_csv, "info_records"),
}


class Stage(NamedTuple):
    """A stage's dependencies and its `run` callable, which takes the fingerprint to store with its outputs."""

    earlier: Sequence[str]
    sources: Sequence[Source]
    settings: Any
    run: Callable[[str], DataFrame]


@dataclass(kw_only=True)
class MonthlyRun:
    """Runner for one month's stages. Each reads the stored upstream outputs, regardless of which run wrote them."""

    refresh: Refresh
    rules: Rules
    ranking_selector: Selector
    info_selector: Selector
    info_columns: Sequence[str]
    recalc_columns: Sequence[str]
    recalc_rules: Mapping[str, RecalcRule] | None
    pages_dir: str | None = None
    raw_files: Mapping[str, str | None] = field(default_factory=dict)
    resume_batch_size: int | None = None
    force: bool = False
    run_id: str | None = None
    _ran: set[str] = field(default_factory=set, init=False)
    _outputs: dict[str, Source] = field(default_factory=dict, init=False)
    _parts: dict[str, Part] = field(default_factory=dict, init=False)
    _learned: DataFrame | None = field(default=None, init=False)
    _names: KeyCounts | None = field(default=None, init=False)

    def run(self, enabled_stages: Collection[str], publish_taxonomy: bool) -> DataFrame:
        """Bring the enabled stages up to date and return the result of the last one."""
        if not enabled_stages or not set(enabled_stages) <= set(STAGES):
            raise ValueError(
                f"stages must be some of {', '.join(STAGES)}, not {list(enabled_stages)}"
            )
        builders = (
            self._ranking,
            self._info,
            self._join,
            self._recalc,
            self._automerge,
            self._fusion,
        )
        stage_builders = dict(zip(STAGES, builders))
        ordered_stages = [name for name in STAGES if name in enabled_stages]
        root_stages = [
            name
            for name in ordered_stages
            if name in CSV_OVERRIDES and not stage_builders[name]().earlier
        ]
        actions = [
            partial(self._update, name, stage_builders[name]()) for name in root_stages
        ]
        if root_stages and "automerge" in ordered_stages:
            # Fingerprint the previous catalogue and taxonomy concurrently with ingestion to avoid adding latency.
            actions += [source.identify for source in self._automerge().sources]
        concurrently(self.refresh.spark, *actions)
        for name in ordered_stages:
            if name not in root_stages:
                self._update(name, stage_builders[name]())
        return (
            self._publish(publish_taxonomy)
            if "fusion" in ordered_stages
            else self._read(ordered_stages[-1])
        )

    def _update(self, name: str, stage: Stage) -> None:
        inputs = [*map(self._output, stage.earlier), *stage.sources]
        input_fingerprint = fingerprint(
            stage.settings, [source.identify() for source in inputs]
        )
        parts = {table: self.refresh.stored(table) for table in STAGE_OUTPUTS[name]}
        if not self.force and all(
            part and part.made_from == input_fingerprint for part in parts.values()
        ):
            log.info("stage %s of %s is up to date", name, self.refresh.month)
            self._adopt(name, parts)
            return
        log.info("running stage %s of %s", name, self.refresh.month)
        df = stage.run(input_fingerprint)
        self._ran.add(name)
        # Look up the outputs by fingerprint, since a concurrent run may have already replaced them.
        self._adopt(
            name,
            {table: self.refresh.stored(table, input_fingerprint) for table in parts},
            df,
        )

    def _adopt(
        self, name: str, parts: Mapping[str, Part], df: DataFrame | None = None
    ) -> None:
        """Pin these partitions as the stage's outputs, isolating this run from concurrent publishes."""
        table = STAGE_OUTPUTS[name][0]

        def read() -> DataFrame:
            if df is not None:
                return df
            refresh, part = self.refresh, parts[table]
            return (
                refresh.read_merged(part)
                if name == "automerge"
                else refresh.table(table).scan([part.folder])
            )

        self._parts |= parts
        self._outputs[name] = Source(read, lambda: parts[table].folder)

    def _output(self, name: str) -> Source:
        if name not in self._outputs:
            self._find_skipped(name)
        return self._outputs[name]

    def _read(self, name: str) -> DataFrame:
        return self._output(name).read()

    def _find_skipped(self, name: str) -> None:
        refresh = self.refresh
        tables = STAGE_OUTPUTS[name]
        read_csv, history_table = CSV_OVERRIDES.get(name, (None, None))
        if path := self.raw_files.get(name):
            quarantine_path = refresh.quarantine_of(f"{name}_csv")
            month_filter = F.col(MONTH) == refresh.month
            self._outputs[name] = Source(
                lambda: read_csv(
                    refresh.spark, path, quarantine_path, refresh.month
                ).filter(month_filter),
                lambda: csv_fingerprint(refresh.spark, path),
            )
        elif primary_part := refresh.stored(tables[0]):
            self._adopt(
                name,
                {
                    table: refresh.stored(table, primary_part.made_from)
                    for table in tables
                },
            )
        elif history_table and refresh.has_rows(history_table, refresh.month):
            self._outputs[name] = table_source(
                refresh.spark, refresh.data_dir, history_table, refresh.month
            )
        else:
            raise MissingOutputError(
                f"stage {name} is skipped, but {refresh.table(tables[0]).path} has no {refresh.month}"
            )

    def _publish(self, publish_taxonomy: bool) -> DataFrame:
        refresh = self.refresh
        columns = self._read("automerge").columns
        folders = {
            table: self._parts[table].folder
            for table in ("labelled", "labelled_csv", "taxonomy_updated")
        }
        stages_run = [name for name in STAGES if name in self._ran]
        Revisions(refresh.spark, refresh.out_dir, refresh.month).publish(
            Revision(self.run_id, stages_run, folders, columns)
        )
        if publish_taxonomy:
            refresh.publish(self._taxonomy, folders["taxonomy_updated"])
        return catalogue.with_flag_list(
            self._read("fusion"), columns, Flags(self._taxonomy)
        )

    @cached_property
    def _taxonomy(self) -> DataFrame:
        return (
            self.refresh.read_taxonomy(self._parts["taxonomy_updated"])
            if self._learned is None
            else self._learned
        )

    def _pages(self, page_type: str) -> Source:
        refresh = self.refresh
        return table_source(
            refresh.spark,
            self.pages_dir or refresh.data_dir,
            f"{page_type}_pages",
            refresh.month,
        )

    def _ranking(self) -> Stage:
        refresh = self.refresh
        pages = self._pages("ranking")
        selector = self.ranking_selector

        def ingest(input_fingerprint: str) -> DataFrame:
            return store_rankings(
                pages.read(),
                refresh.out_dir,
                [refresh.month],
                selector,
                input_fingerprint,
            )

        return Stage([], [pages], selector, ingest)

    def _info(self) -> Stage:
        refresh = self.refresh
        pages = self._pages("info")
        selector = self.info_selector
        stored_info = table_source(
            refresh.spark, refresh.data_dir, "info_records", refresh.month
        )

        def ingest(input_fingerprint: str) -> DataFrame:
            return store_info(
                pages.read(),
                refresh.out_dir,
                [refresh.month],
                selector,
                input_fingerprint,
            )

        def resume(input_fingerprint: str) -> DataFrame:
            job = ResumableInfoIngest(
                self._read("ranking"),
                stored_info.read(),
                pages.read(),
                refresh.out_dir,
                refresh.month,
                selector,
            )
            return job.run(self.resume_batch_size, input_fingerprint)

        if self.resume_batch_size is None:
            return Stage([], [pages], selector, ingest)
        return Stage(["ranking"], [pages, stored_info], selector, resume)

    def _join(self) -> Stage:
        def join(input_fingerprint: str) -> DataFrame:
            info = self._read("info")
            if "origin" in info.columns:
                info = info.withColumnRenamed("origin", "info_origin").drop("record_id")
            columns = [*catalogue.origin_columns(info), *self.info_columns]
            joined = catalogue.attach_info(self._read("ranking"), info, columns)
            return self.refresh.table("joined").replace(
                joined, [self.refresh.month], input_fingerprint
            )

        return Stage(["ranking", "info"], [], self.info_columns, join)

    def _recalc(self) -> Stage:
        def enrich(input_fingerprint: str) -> DataFrame:
            enriched = recalculate(
                self._read("join"), self.recalc_columns, self.recalc_rules
            )
            return self.refresh.table("enriched").replace(
                enriched, [self.refresh.month], input_fingerprint
            )

        return Stage(
            ["join"],
            [],
            [self.recalc_columns, sorted((self.recalc_rules or {}).items())],
            enrich,
        )

    def _automerge(self) -> Stage:
        refresh = self.refresh
        rules = {name: as_rule(name, rule) for name, rule in self.rules.items()}

        def merge(input_fingerprint: str) -> DataFrame:
            snapshot = self._read("recalc")
            self._learned, _ = concurrently(
                refresh.spark,
                lambda: refresh.learn_taxonomy(snapshot),
                refresh.old_catalogue.read,
            )
            self._names = catalogue.name_counts(snapshot)
            return refresh.store_merged(
                refresh.merge(snapshot, self._learned, rules, self._names),
                self._learned,
                input_fingerprint,
            )

        return Stage(
            ["recalc"],
            [refresh.old_catalogue, refresh.old_taxonomy],
            [rules, refresh.add_flags],
            merge,
        )

    def _fusion(self) -> Stage:
        refresh = self.refresh

        def fuse(input_fingerprint: str) -> DataFrame:
            return refresh.store_labelled(
                self._read("automerge"), self._taxonomy, self._names, input_fingerprint
            )

        return Stage(
            ["automerge"], [refresh.old_catalogue], refresh.label_headings, fuse
        )


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = NEXT_RUN_MONTH,
    interval: int = NEXT_RUN_INTERVAL,
    edited_csv: str | None = None,
    first_run: bool = False,
    old_sources: Sequence[str] = OLD_SOURCES,
    stages: Collection[str] = STAGES,
    publish_taxonomy: bool = True,
    ranking_selector: Selector = RANKING_TABLE_CLASS,
    info_selector: Selector = INFO_TABLE_CLASS,
    info_columns: Sequence[str] = PROFILE_COLUMNS,
    recalc_columns: Sequence[str] = RECALCULATED_COLUMNS,
    recalc_rules: Mapping[str, RecalcRule] | None = None,
    rules: Rules = catalogue.MONTHLY_RULES,
    add_flags: bool = True,
    label_headings: bool = False,
    taxonomy_csv: str | None = None,
    taxonomy_as_csv: bool = False,
    pages_dir: str | None = None,
    ranking_csv: str | None = None,
    info_csv: str | None = None,
    force: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run the monthly pipeline: ranking and info ingestion, join, recalculation, automerge, fusion and taxonomy.

    Enabled `stages` run only if stale, unless `force` is set. Fingerprints do not detect code changes in this library
    or in functions called by a UDF. A changed table is published as the month's next revision, tagged with `run_id`,
    followed by the taxonomy. If nothing has changed, nothing is written.

    A disabled stage is read from its existing output under `out_dir`, so running stages individually or together gives
    the same result. A disabled ingest stage can instead be read from the raw files `ranking_csv` or `info_csv`, and
    falls back to its history table. Fetched pages are read from `pages_dir`, which defaults to `data_dir`.
    See `Refresh` for how the previous catalogue is resolved and for the curator file options.
    """
    refresh_args = spark, data_dir, output_folder(spark, out_dir), month, interval
    file_settings = dict(
        taxonomy_csv=taxonomy_csv,
        label_headings=label_headings,
        taxonomy_as_csv=taxonomy_as_csv,
    )
    return MonthlyRun(
        refresh=Refresh(
            *refresh_args,
            edited_csv,
            first_run,
            add_flags,
            old_sources,
            **file_settings,
        ),
        rules=rules,
        ranking_selector=ranking_selector,
        info_selector=info_selector,
        info_columns=info_columns,
        recalc_columns=recalc_columns,
        recalc_rules=recalc_rules,
        pages_dir=pages_dir,
        raw_files={"ranking": ranking_csv, "info": info_csv},
        force=force,
        run_id=run_id,
    ).run(stages, publish_taxonomy)


def monthly_run_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = RUN_MONTH,
    interval: int = 1,
    edited_csv: str | None = None,
    first_run: bool = False,
    old_sources: Sequence[str] = OLD_SOURCES,
    stages: Collection[str] = STAGES[1:],
    publish_taxonomy: bool = True,
    ranking_selector: Selector = RANKING_TABLE_CLASS,
    info_selector: Selector = INFO_TABLE_CLASS,
    info_columns: Sequence[str] = PROFILE_COLUMNS,
    recalc_columns: Sequence[str] = RECALCULATED_COLUMNS,
    recalc_rules: Mapping[str, RecalcRule] | None = None,
    rules: Rules = catalogue.MONTHLY_RULES,
    add_flags: bool = True,
    label_headings: bool = False,
    taxonomy_csv: str | None = None,
    taxonomy_as_csv: bool = False,
    batch_size: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Restart an interrupted monthly run: skip up-to-date stages, resume info ingestion and run the remaining stages.

    The ranking stage is disabled by default; if it has no output under `out_dir`, the month is read from ranking_rows.
    Partial outputs are never treated as complete. info_origin shows whether a row's info was 'stored' or 'resumed'.
    """
    refresh_args = spark, data_dir, output_folder(spark, out_dir), month, interval
    file_settings = dict(
        taxonomy_csv=taxonomy_csv,
        label_headings=label_headings,
        taxonomy_as_csv=taxonomy_as_csv,
    )
    return MonthlyRun(
        refresh=Refresh(
            *refresh_args,
            edited_csv,
            first_run,
            add_flags,
            old_sources,
            **file_settings,
        ),
        rules=rules,
        ranking_selector=ranking_selector,
        info_selector=info_selector,
        info_columns=info_columns,
        recalc_columns=recalc_columns,
        recalc_rules=recalc_rules,
        resume_batch_size=batch_size,
    ).run(stages, publish_taxonomy)
