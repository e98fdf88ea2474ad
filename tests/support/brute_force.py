"""Plain Python reference implementations for jobs whose expected output can't be written in SQL.

Each ``BruteForce`` method named after a job produces that job's expected rows, either as dicts or
as tuples in the job's column order.
"""

import json
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import cache
from itertools import pairwise

import yaml

from modelcensus.sources.schemas import REPORT
from tests.support import graphs
from tests.support.exports import FEATURE_SPEC, HISTORY, MANIFEST, Rows

EXPORTED = "2025-07-01T00:00:00"
REFRESHED = "2025-08-01T00:00:00"
COMMIT = "mlflow.source.git.commit"


def get_nested(value, *path, kind=object):
    """Return the value at a nested key path, or None if it is missing or not of type ``kind``."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if kind is object or type(value) is kind else None


def compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def whole_number(digits):
    """Parse a JSON integer, falling back to float if it would overflow a bigint."""
    return int(digits) if int(digits).bit_length() < 64 else float(digits)


def strict(text, kind):
    try:
        return get_nested(
            json.loads(text or "", parse_int=whole_number, parse_constant=int),
            kind=kind,
        )
    except ValueError:
        return None


@cache
def mapping_in(content):
    try:
        return get_nested(yaml.safe_load((content or b"").decode()), kind=dict)
    except (ValueError, yaml.YAMLError):
        return None


def parse_integer(text):
    digits = text.strip(" ")
    digits = digits[1:] if digits[:1] in ("+", "-") else digits
    return (
        int(text)
        if digits.isascii() and digits.isdigit() and len(digits) <= 18
        else None
    )


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def objects(elements):
    return [
        (pos, element)
        for pos, element in enumerate(elements or [], 1)
        if type(element) is dict
    ]


def listed(spec, key):
    return [
        item
        for _, entry in objects(get_nested(spec, key, kind=list))
        for item in entry.items()
    ]


def signature_text(manifest, side):
    value = get_nested(manifest, "signature", side)
    return value if value is None or type(value) is str else compact(value)


def signature_objects(manifest, side):
    value = get_nested(manifest, "signature", side)
    return objects(
        strict(value, list) if type(value) is str else get_nested(value, kind=list)
    )


def get_loader_module(document):
    return get_nested(document, "flavors", "python_function", "loader_module", kind=str)


def flavors_in(entry):
    flavors = entry.get("flavors", {}) if type(entry) is dict else None
    return list(flavors) if type(flavors) is dict else None


def count_distinct_models(versions) -> int:
    return len({version["name"] for version in versions})


def live(versions, stages=("Production",)) -> Rows:
    return [version for version in versions if version["current_stage"] in stages]


def creation_date(version):
    millis = version["creation_timestamp"]
    return (
        None if millis is None else datetime.fromtimestamp(millis // 1000, UTC).date()
    )


class BruteForce:
    def __init__(self, tables: dict[str, Rows], contexts: Rows):
        """``contexts`` holds the ``run_context`` rows, which have their own SQL reference query."""
        self.tables = tables
        self.models = {row["name"]: row for row in tables["registered_models"]}
        self.versions = tables["model_versions"]
        self.names = {version["name"] for version in self.versions}
        self.trained = [version for version in self.versions if version["run_id"]]
        self.stored_runs = {row["run_id"]: row for row in tables["runs"]}
        self.runs = {
            key: run
            for key, run in self.stored_runs.items()
            if run["fetch_error"] is None
        }
        self.experiments = {row["experiment_id"]: row for row in tables["experiments"]}
        self.files = {
            (f["run_id"], f["path"]): f["content"] for f in tables["run_artifacts"]
        }
        self.contexts = {row["run_id"]: row for row in contexts}

    # Per-run helpers

    def _tag(self, run_id, key):
        return get_nested(self.runs, run_id, "tags", key)

    def _inputs(self, run_id):
        return get_nested(self.runs, run_id, "dataset_inputs") or []

    def _document(self, run_id, path):
        return mapping_in(self.files.get((run_id, path)))

    def having(self, path):
        return [run_id for run_id, artifact_path in self.files if artifact_path == path]

    def _sound_manifest(self, run_id):
        manifest = self._document(run_id, MANIFEST)
        return (
            manifest if type(get_nested(manifest, "signature") or {}) is dict else None
        )

    def _last_logged(self, run_id):
        return (strict(self._tag(run_id, HISTORY), list) or [None])[-1]

    def _format(self, run_id):
        logged = self._last_logged(run_id)
        manifest = self._sound_manifest(run_id)
        candidates = [flavors_in(logged), flavors_in(manifest) or None]
        has_valid_flavors = flavors_in(manifest) is not None and (
            "python_function" not in flavors_in(manifest)
            or get_nested(manifest, "flavors", "python_function", kind=dict) is not None
        )
        return {
            "model_signature_inputs": signature_text(manifest, "inputs"),
            "model_signature_outputs": signature_text(manifest, "outputs"),
            "model_flavors": next(
                (compact(c) for c in candidates if c is not None), None
            ),
            "loader_module": get_loader_module(logged)
            or get_loader_module(manifest if has_valid_flavors else logged),
        }

    def declared(self, run_id):
        return [
            name
            for name, _ in listed(self._document(run_id, FEATURE_SPEC), "input_tables")
        ]

    def _columns(self, run_id):
        """Yield (name, source, table, feature, lookup keys) for each input column."""
        for name, entry in listed(
            self._document(run_id, FEATURE_SPEC), "input_columns"
        ):
            match entry:
                case {"source": "feature_store"}:
                    keys = entry.get("lookup_key", [])
                    feature_ref = entry.get("table_name", ""), entry.get(
                        "feature_name", name
                    )
                    yield name, "feature_store", *feature_ref, (
                        [keys] if type(keys) is str else keys
                    )
                case dict():
                    yield name, entry.get("source"), None, None, None

    def _lookups(self, run_id):
        return [
            column[2:]
            for column in self._columns(run_id)
            if column[1] == "feature_store"
        ]

    def _features(self, run_id):
        return {
            (t, feature)
            for t, feature, _ in self._lookups(run_id)
            if t and feature is not None
        }

    def feature_tables(self, run_id):
        unmatched_lookups = group_by_key(
            (table, rest) for table, *rest in self._lookups(run_id)
        )
        table_lookups = [
            (table, unmatched_lookups.pop(table, [])) for table in self.declared(run_id)
        ]
        if (
            not table_lookups
            or self._document(run_id, FEATURE_SPEC).get("input_columns", []) is None
        ):
            return []
        if any(keys is None for _, lookups in table_lookups for _, keys in lookups):
            return []
        return [
            {
                "table_name": table,
                "features": [feature for feature, _ in lookups],
                "lookup_keys": list(
                    dict.fromkeys(key for _, keys in lookups for key in keys)
                ),
            }
            for table, lookups in table_lookups
        ]

    def lineage(self, run_id):
        fields = self._format(run_id)
        tables = "feature_store" in str(
            fields["loader_module"]
        ) and self.feature_tables(run_id)
        return fields | {
            "feature_tables_json": compact(tables) if tables else None,
            "dataset_inputs_json": (
                compact(self._inputs(run_id)) if self._inputs(run_id) else None
            ),
            "datasets_tag_json": self._tag(run_id, "mlflow.datasets") or None,
        }

    def _payload(self, run_id):
        map_columns = ("params", "metrics", "tags") if run_id in self.runs else ()
        return {
            f"run_{name}_json": compact(self._spelled(run_id, name))
            for name in map_columns
        }

    def _spelled(self, run_id, name):
        return {
            key: (
                json.dumps(value)
                if type(value) is float and not math.isfinite(value)
                else value
            )
            for key, value in (self.runs[run_id][name] or {}).items()
        }

    # Registry report

    def _row(self, name, fields, error):
        fields = fields | {
            "model_name": name,
            "model_description": get_nested(self.models, name, "description") or "",
            "workspace_host": "https://registry.example",
            "extraction_error": error and error[:200],
        }
        return {column: fields.get(column) for column in REPORT.names[:-1]}

    def version_row(self, version):
        run_id, error = version["run_id"], None
        fields = {f"version_{key}": value for key, value in version.items()}
        for key in ("description", "source", "run_id", "run_link"):
            fields[f"version_{key}"] = version[key] or ""
        fields |= {
            "version_number": parse_integer(version["version"]),
            "version_creation_ts": version["creation_timestamp"],
            "version_last_updated_ts": version["last_updated_timestamp"],
            "version_tags": compact(
                dict(tuple(tag.values()) for tag in version["tags"] or [])
            ),
        }
        if run_id:
            fields |= (
                self.contexts.get(run_id, {})
                | self._payload(run_id)
                | self.lineage(run_id)
            )
            missing_run = {"fetch_error": f"RUN_NOT_FOUND: {run_id}"}
            error = self.stored_runs.get(run_id, missing_run)["fetch_error"]
        return self._row(version["name"], fields, error)

    def _report(self, versions):
        versions_by_model = group_by_key(
            (version["name"], version) for version in versions
        )
        error_fields = {"version_number": -1, "version_status": "ERROR"}
        for name, model in self.models.items():
            if model["list_error"] is not None:
                yield self._row(name, error_fields, model["list_error"])
                continue
            if name not in versions_by_model:
                yield self._row(
                    name, {"version_number": 0, "version_status": "NO_VERSIONS"}, None
                )
            for version in sorted(
                versions_by_model[name], key=lambda v: (v["listing_pos"], v["version"])
            ):
                if parse_integer(version["version"]) is None:
                    yield self._row(
                        name, error_fields, f"INVALID_VERSION: {version['version']}"
                    )
                    break
                yield self.version_row(version)

    def _updated(self):
        updates = sorted(
            self.tables["version_updates"],
            key=lambda u: (u["changed_at"], u["update_id"]),
        )
        latest_by_key = {
            (row["name"], row["version"]): row for row in self.versions + updates
        }
        return [row for row in latest_by_key.values() if not row.get("deleted")]

    def registry_report(self):
        return [row | {"extracted_at": EXPORTED} for row in self._report(self.versions)]

    def registry_csv_export(self):
        for row in self.registry_report():
            yield {
                column: None if value == "" else value for column, value in row.items()
            }

    def model_report(self):
        production_models = {version["name"] for version in live(self.versions)}
        null_fields = {"run_params_json": None, "run_metrics_json": None}
        return [
            row | null_fields
            for row in self._report(self.versions)
            if row["model_name"] in production_models
        ]

    def version_metadata(self):
        valid_versions = [
            version
            for version in self.versions
            if parse_integer(version["version"]) is not None
        ]
        return [
            self.version_row(version) | {"run_metrics_json": None}
            for version in valid_versions
        ]

    def report_incremental_refresh(self):
        updated_models = {update["name"] for update in self.tables["version_updates"]}
        for row in self._report(self._updated()):
            yield row | {
                "extracted_at": (
                    REFRESHED if row["model_name"] in updated_models else EXPORTED
                )
            }

    def report_snapshot_archive(self):
        for extracted_at, versions in (
            (EXPORTED, self.versions),
            (REFRESHED, self._updated()),
        ):
            if rows := list(self._report(versions)):
                error_count = sum(bool(row["extraction_error"]) for row in rows)
                production_count = sum(
                    row["version_current_stage"] == "Production" for row in rows
                )
                yield extracted_at, len(self.models), len(
                    rows
                ), error_count, production_count

    def version_snapshot_diff(self):
        def flatten_version(version):
            text_fields = {
                k: version[k] or ""
                for k in ("description", "source", "run_id", "run_link")
            }
            tags = {f"tag:{tag['key']}": tag["value"] for tag in version["tags"] or []}
            return (
                text_fields
                | tags
                | {key: version[key] for key in ("status", "current_stage")}
            )

        old = {(v["name"], v["version"]): flatten_version(v) for v in self.versions}
        new = {(v["name"], v["version"]): flatten_version(v) for v in self._updated()}
        for key in old.keys() ^ new.keys():
            yield *key, "", "added" if key in new else "removed", None, None
        for key in old.keys() & new.keys():
            for field in old[key] | new[key]:
                if old[key].get(field) != new[key].get(field):
                    yield *key, field, "edited", old[key].get(field), new[key].get(
                        field
                    )

    def run_lineage(self):
        return [
            {"run_id": key} | self.lineage(key)
            for key in {v["run_id"] for v in self.trained}
        ]

    def run_payload_json(self):
        return [{"run_id": run_id} | self._payload(run_id) for run_id in self.runs]

    def run_model_format(self):
        run_ids = self.stored_runs.keys() | {run_id for run_id, _ in self.files}
        return [
            {"run_id": run_id} | self._format(run_id) for run_id in run_ids if run_id
        ]

    def run_feature_tables(self):
        for run_id in self.having(FEATURE_SPEC):
            for position, table in enumerate(self.feature_tables(run_id), 1):
                yield run_id, position, *table.values()

    # Raw API response ingestion

    def model_pages_ingest(self):
        descriptions, page_ids = {}, defaultdict(set)
        for page in sorted(
            self.tables["model_pages"], key=lambda p: (p["fetched_at"], p["page_id"])
        ):
            for entry in (
                get_nested(strict(page["body"], dict), "registered_models", kind=list)
                or []
            ):
                if name := get_nested(entry, "name", kind=str):
                    descriptions[name] = (
                        get_nested(entry, "description", kind=str) or ""
                    )
                    page_ids[name].add(page["page_id"])
        existing = {
            name: model["description"] or "" for name, model in self.models.items()
        }
        for name, description in (existing | descriptions).items():
            change = "same" if description == existing.get(name) else "changed"
            change = (
                "new"
                if name not in existing
                else change if page_ids[name] else "unlisted"
            )
            yield name, description, change, len(page_ids[name])

    def listing_page_gaps(self):
        def parse_body(page):
            body = strict(page["body"], dict)
            return (
                body
                if type(get_nested(body, "registered_models")) in (list, type(None))
                else None
            )

        unique_pages = {
            page["page_id"]: page for page in self.tables["model_pages"]
        }.values()
        listings, is_retry = [[]], False
        for page in sorted(
            unique_pages, key=lambda page: (page["fetched_at"], page["page_id"])
        ):
            if not page["page_token"] and not is_retry:
                listings.append([])
            listings[-1].append(page)
            is_retry = not page["page_token"] and parse_body(page) is None
        for pages in listings:
            attempts_by_token = group_by_key(
                (page["page_token"] or "", page) for page in pages
            )
            for page in pages:
                if all(
                    parse_body(attempt) is None
                    for attempt in attempts_by_token[page["page_token"] or ""]
                ):
                    yield page["page_id"], page["fetched_at"], "unreadable"
                next_token = get_nested(strict(page["body"], dict), "next_page_token")
                if next_token and next_token not in attempts_by_token:
                    yield page["page_id"], page["fetched_at"], "next_page_missing"

    def _fetches(self):
        return sorted(
            self.tables["run_fetches"], key=lambda f: (f["fetched_at"], f["fetch_id"])
        )

    def _good_fetches(self):
        responses = [
            (f, get_nested(strict(f["body"], dict), "run")) for f in self._fetches()
        ]
        return {
            fetch["run_id"]: (fetch["fetch_id"], run)
            for fetch, run in responses
            if fetch["http_status"] == 200
            and get_nested(run, "info", "run_id") == fetch["run_id"]
        }

    def run_fetches_ingest(self):
        field_types = {
            "experiment_id": str,
            "status": str,
            "start_time": int,
            "end_time": int,
        }
        for run_id, (fetch_id, run) in self._good_fetches().items():
            key_value_lists = (
                get_nested(run, "data", name, kind=list) or []
                for name in ("tags", "params", "metrics")
            )
            tags, params, metrics = (
                {
                    p["key"]: p.get("value")
                    for p in pairs
                    if get_nested(p, "key", kind=str) is not None
                }
                for pairs in key_value_lists
            )
            score = metrics.get("val_score")
            inputs = get_nested(run, "inputs", "dataset_inputs", kind=list) or []
            yield (
                run_id,
                fetch_id,
                *(
                    get_nested(run, "info", key, kind=kind)
                    for key, kind in field_types.items()
                ),
                get_nested(tags, "mlflow.user", kind=str),
                float(score) if type(score) in (int, float) else None,
                *map(len, (tags, params, metrics, inputs)),
            )

    def failed_run_repair(self):
        successful_fetches = self._good_fetches()
        fetches_by_run = group_by_key((f["run_id"], f) for f in self._fetches())
        for version in self.trained:
            if (run_id := version["run_id"]) not in self.runs:
                outcome, info = "not_retried", None
                if run_id in successful_fetches:
                    outcome, info = "repaired", successful_fetches[run_id][1]["info"]
                elif fetches_by_run[run_id]:
                    outcome = (
                        "gone"
                        if fetches_by_run[run_id][-1]["http_status"] == 404
                        else "failing"
                    )
                attempts = len({fetch["fetch_id"] for fetch in fetches_by_run[run_id]})
                status, experiment_id = (
                    get_nested(info, key, kind=str)
                    for key in ("status", "experiment_id")
                )
                run_fields = (
                    status,
                    experiment_id,
                    get_nested(self.experiments, experiment_id, "name"),
                )
                yield version["name"], version[
                    "version"
                ], run_id, outcome, attempts, *run_fields

    # Catalogs

    def decode_manifests(self):
        for run_id in self.having(MANIFEST):
            manifest = self._sound_manifest(run_id)
            signatures = (
                signature_text(manifest, side) for side in ("inputs", "outputs")
            )
            is_readable = self._document(run_id, MANIFEST) is not None
            yield run_id, is_readable, *signatures, flavors_in(
                manifest
            ) or None, get_loader_module(manifest)

    def feature_spec_columns(self):
        for run_id in self.having(FEATURE_SPEC):
            for position, column in enumerate(self._columns(run_id), 1):
                is_declared = column[2] in self.declared(run_id)
                yield run_id, position, *column, (
                    is_declared if column[1] == "feature_store" else None
                )

    def signature_columns(self):
        for run_id in self.having(MANIFEST):
            for side in ("inputs", "outputs"):
                for pos, entry in signature_objects(
                    self._document(run_id, MANIFEST), side
                ):
                    yield run_id, side, pos, get_nested(
                        entry, "name", kind=str
                    ), get_nested(entry, "type", kind=str)

    def logged_model_history(self):
        for run_id in self.runs:
            history = strict(self._tag(run_id, HISTORY), list)
            for pos, entry in objects(history):
                text_fields = (
                    get_nested(entry, key, kind=str)
                    for key in ("artifact_path", "utc_time_created")
                )
                yield run_id, pos, pos == len(history), *text_fields, flavors_in(
                    entry
                ), get_loader_module(entry)

    def file_state(self, run_id, path):
        if (run_id, path) not in self.files:
            return "missing"
        return "unreadable" if self._document(run_id, path) is None else "ok"

    def stream_artifact_lineage(self):
        for run_id in {*self.having(MANIFEST), *self.having(FEATURE_SPEC)}:
            states = (
                self.file_state(run_id, path) for path in (MANIFEST, FEATURE_SPEC)
            )
            yield run_id, *states, get_loader_module(
                self._sound_manifest(run_id)
            ), self.declared(run_id)

    # Audits

    def dataset_tag_reconciliation(self):
        for run_id in self.runs:
            inputs = {
                (entry["name"], entry["digest"] or "") for entry in self._inputs(run_id)
            }
            entries = strict(self._tag(run_id, "mlflow.datasets"), list) or []
            tagged = {
                (get_nested(e, "name", kind=str), get_nested(e, "hash", kind=str) or "")
                for e in entries
            }
            yield from (
                (run_id, *p, p in inputs, p in tagged) for p in inputs | tagged if p[0]
            )

    def history_manifest_conflicts(self):
        for run_id in self.runs:
            documents = self._last_logged(run_id), self._sound_manifest(run_id)
            if all(map(flavors_in, documents)):
                loaders = [
                    get_loader_module(document) or None for document in documents
                ]
                flavors_differ = set(flavors_in(documents[0])) != set(
                    flavors_in(documents[1])
                )
                loaders_differ = all(loaders) and loaders[0] != loaders[1]
                if flavors_differ or loaders_differ:
                    yield run_id, flavors_differ, loaders_differ, *loaders

    def report_column_fill(self):
        report = self.registry_report()
        for column in REPORT.names:
            value_counts = Counter(row[column] for row in report)
            empty_count = value_counts[""] + value_counts["{}"] + value_counts["[]"]
            yield column, len(report) - empty_count - value_counts[
                None
            ], empty_count, value_counts[None]

    def silent_failure_audit(self):
        for version in self.trained:
            run_id = version["run_id"]
            problems = {
                f"manifest_{self.file_state(run_id, MANIFEST)}",
                f"feature_spec_{self.file_state(run_id, FEATURE_SPEC)}",
            } - {"manifest_ok", "feature_spec_ok", "feature_spec_missing"}
            if (
                run_id in self.runs
                and self.runs[run_id]["experiment_id"] not in self.experiments
            ):
                problems.add("experiment_missing")
            for label, key in (
                ("history", HISTORY),
                ("datasets_tag", "mlflow.datasets"),
            ):
                if (
                    self._tag(run_id, key)
                    and strict(self._tag(run_id, key), list) is None
                ):
                    problems.add(f"{label}_malformed")
            yield from (
                (version["name"], version["version"], p, run_id) for p in problems
            )

    def source_path_manifests(self):
        for version in self.trained:
            run_id = version["run_id"]
            source = version["source"] or ""
            prefix = f"runs:/{run_id}/"
            separator = prefix if source.startswith(prefix) else f"/{run_id}/artifacts/"
            if (folder := source.partition(separator)[2].rstrip("/")) not in (
                "",
                "model",
            ):
                artifact_key = run_id, f"{folder}/MLmodel"
                signatures = (
                    signature_text(self._document(*artifact_key), s)
                    for s in ("inputs", "outputs")
                )
                yield version["name"], version[
                    "version"
                ], folder, artifact_key in self.files, *signatures

    def lineage_coverage(self):
        groups = defaultdict(list, {(0, "all", "all"): []})
        for version in self.versions:
            run_id = version["run_id"] or None
            day = creation_date(version)
            coverage_flags = (
                run_id in self.runs,
                self._tag(run_id, "mlflow.user"),
                self._tag(run_id, COMMIT),
                self._inputs(run_id) or self._tag(run_id, "mlflow.datasets"),
                get_nested(self._document(run_id, MANIFEST), "signature", "inputs")
                is not None,
            )
            stage = str(version["current_stage"])
            quarter = f"{day.year}-Q{(day.month + 2) // 3}" if day else "unknown"
            for key in ((2, stage, quarter), (1, stage, "all"), (0, "all", "all")):
                groups[key].append(coverage_flags)
        for key, rows in groups.items():
            counts = (sum(bool(row[index]) for row in rows) for index in range(5))
            complete_ratio = sum(map(all, rows)) / len(rows) if rows else None
            yield *key, len(rows), *counts, complete_ratio

    def flavor_adoption(self):
        month_version_pairs = [
            (creation_date(v).replace(day=1), v)
            for v in self.versions
            if creation_date(v)
        ]
        totals = Counter(month for month, _ in month_version_pairs)
        versions_by_month_flavor = defaultdict(list)
        for month, version in month_version_pairs:
            flavors = strict(
                self._format(version["run_id"] or None)["model_flavors"], list
            )
            for flavor in flavors or ["unknown"]:
                versions_by_month_flavor[month, flavor].append(version)
        for (month, flavor), versions in versions_by_month_flavor.items():
            yield month, flavor, len(versions), count_distinct_models(versions), len(
                versions
            ) / totals[month]

    # Lineage

    def lineage_edges(self):
        edges = set()
        for version in self.versions:
            run_id, version_id = (
                version["run_id"],
                f"{version['name']}/{version['version']}",
            )
            experiment_id = get_nested(self.runs, run_id, "experiment_id")
            upstream_nodes = [
                ("experiment", experiment_id),
                ("commit", self._tag(run_id, COMMIT)),
                ("job", self._tag(run_id, "mlflow.databricks.jobID")),
                (
                    "training_table",
                    get_nested(
                        self.experiments,
                        experiment_id,
                        "tags",
                        "_databricks_automl.table_name",
                    ),
                ),
                *(("dataset", entry["name"]) for entry in self._inputs(run_id)),
                *(("feature_table", table) for table in self.declared(run_id)),
            ]
            edges |= {(*node, "run", run_id) for node in upstream_nodes}
            edges.add(("run", run_id, "version", version_id))
            edges.add(("version", version_id, "model", version["name"]))
        return filter(all, edges)

    def feature_table_impact(self):
        table_version_pairs = (
            (table, v)
            for v in self.trained
            for table in set(self.declared(v["run_id"]))
        )
        for table, versions in group_by_key(table_version_pairs).items():
            timestamps = [v["creation_timestamp"] for v in versions if creation_date(v)]
            counts = (
                len(versions),
                count_distinct_models(versions),
                len(live(versions)),
                count_distinct_models(live(versions)),
            )
            yield table, *counts, max(timestamps, default=None)

    def feature_usage(self):
        versions_by_feature = group_by_key(
            (feature, v)
            for v in self.trained
            for feature in self._features(v["run_id"])
        )
        model_counts_by_table = group_by_key(
            (table, count_distinct_models(versions))
            for (table, _), versions in versions_by_feature.items()
        )
        for (table, feature), versions in versions_by_feature.items():
            rank = 1 + sum(
                count > count_distinct_models(versions)
                for count in model_counts_by_table[table]
            )
            active_count = len(live(versions, ("Production", "Staging")))
            yield table, feature, len(versions), count_distinct_models(
                versions
            ), active_count, rank

    def lookup_key_conflicts(self):
        lookups = {
            (table, ",".join(sorted(set(keys))), run_id)
            for run_id in self.having(FEATURE_SPEC)
            for table, _, keys in self._lookups(run_id)
            if table and keys
        }
        for table, key_sets in group_by_key(
            lookup[:2] for lookup in sorted(lookups)
        ).items():
            if len(ranking := Counter(key_sets).most_common()) > 1:
                yield from ((table, *entry, entry == ranking[0]) for entry in ranking)

    def _oldest_first(self):
        def sort_key(version):
            return (
                bool(creation_date(version)),
                version["creation_timestamp"],
                version["version"],
            )

        return sorted(self.trained, key=sort_key)

    def _neighbours(self, extract):
        """Yield (name, version, previous version, old value, new value) for consecutive versions."""
        version_values = ((v, extract(v["run_id"])) for v in self._oldest_first())
        history_by_model = group_by_key(
            (v["name"], (v["version"], value))
            for v, value in version_values
            if value is not None
        )
        for name, history in history_by_model.items():
            for (prev_version, old), (version, new) in pairwise(history):
                yield name, version, prev_version, old, new

    def _input_columns(self, run_id):
        entries = signature_objects(self._document(run_id, MANIFEST), "inputs")
        return [
            (get_nested(e, "name", kind=str), get_nested(e, "type", kind=str))
            for _, e in entries
        ]

    def signature_changes(self):
        def get_input_types(run_id):
            return (
                dict(c for c in reversed(self._input_columns(run_id)) if None not in c)
                or None
            )

        for name, version, prev_version, old, new in self._neighbours(get_input_types):
            for column in {column for column, _ in old.items() ^ new.items()}:
                change = (
                    "added"
                    if column not in old
                    else "retyped" if column in new else "removed"
                )
                yield name, version, column, prev_version, change, old.get(
                    column
                ), new.get(column)

    def feature_changes(self):
        def get_features(run_id):
            columns = get_nested(
                self._document(run_id, FEATURE_SPEC), "input_columns", kind=list
            )
            return None if columns is None else self._features(run_id)

        for name, version, prev_version, old, new in self._neighbours(get_features):
            for feature in old ^ new:
                yield name, version, *feature, prev_version, (
                    "added" if feature in new else "removed"
                )

    @property
    def latest_inputs(self) -> dict[str, set]:
        """Input column names for each model, from its latest version with named inputs."""
        model_inputs = (
            (
                version["name"],
                {name for name, _ in self._input_columns(version["run_id"])} - {None},
            )
            for version in self._oldest_first()
        )
        return {model: names for model, names in model_inputs if names}

    def feature_table_suggestions(self):
        model_table_pairs = {
            (v["name"], table)
            for v in self.trained
            for table in self.declared(v["run_id"])
        }
        return graphs.compute_recommendations(model_table_pairs, 3)

    # Dependencies

    def run_tree_roots(self):
        parents = {
            run_id: self._tag(run_id, "mlflow.parentRunId") or None
            for run_id in self.runs
        }
        roots_and_depths = {
            run_id: graphs.find_root_and_depth(parents, run_id) for run_id in parents
        }
        tree_sizes = Counter(
            root for root, _ in roots_and_depths.values() if root is not None
        )
        return [
            (run_id, root, depth, tree_sizes.get(root))
            for run_id, (root, depth) in roots_and_depths.items()
        ]

    def sweep_summaries(self):
        registered_run_ids = {version["run_id"] for version in self.trained}
        nested_runs = (
            (root, self.runs[key])
            for key, root, depth, _ in self.run_tree_roots()
            if depth
        )
        for root, trials in group_by_key(nested_runs).items():
            spans = [(run["start_time"], run["end_time"]) for run in trials]
            scores = {
                run["run_id"]: score
                for run in trials
                if (score := get_nested(run, "metrics", "val_score")) is not None
                if run["status"] == "FINISHED" and math.isfinite(score)
            }
            best_run_id = max(sorted(scores), key=scores.get, default=None)
            yield (
                root,
                len(trials),
                sum(run["status"] == "FAILED" for run in trials),
                sum(run["run_id"] in registered_run_ids for run in trials),
                sum(max(span[1] - span[0], 0) for span in spans if None not in span),
                best_run_id,
                scores.get(best_run_id),
                None if best_run_id is None else best_run_id in registered_run_ids,
            )

    def _version_edges(self):
        keys = [(version["name"], version["version"]) for version in self.versions]
        keys_by_uri = group_by_key(("models:/" + "/".join(key), key) for key in keys)
        for key, version in zip(keys, self.versions, strict=True):
            for record in (version, *self._inputs(version["run_id"] or None)):
                yield from ((key, target) for target in keys_by_uri[record["source"]])

    def _model_edges(self):
        return {(a, b) for (a, _), (b, _) in self._version_edges() if a != b}

    def version_ancestry(self):
        adjacency = graphs.build_adjacency_list(self._version_edges())
        stages = {(v["name"], v["version"]): v["current_stage"] for v in self.versions}
        for key in adjacency:
            for ancestor, hops in graphs.compute_hop_distances(adjacency, key).items():
                if hops:
                    yield *key, *ancestor, hops, stages[ancestor]

    def retired_upstream_versions(self):
        archived = (row for row in self.version_ancestry() if row[5] == "Archived")
        ancestors_by_version = group_by_key(
            (row[:2], (row[4], *row[2:4])) for row in archived
        )
        for version in live(self.versions):
            if ancestors := ancestors_by_version[version["name"], version["version"]]:
                yield version["name"], version["version"], len(ancestors), *min(
                    ancestors
                )

    def model_criticality(self):
        dependent_counts = Counter(target for _, target in self._model_edges())
        scores = graphs.compute_page_rank(self.names, self._model_edges())
        return [(name, dependent_counts[name], score) for name, score in scores.items()]

    def retrain_order(self):
        dependency_counts = Counter(source for source, _ in self._model_edges())
        levels = graphs.compute_topological_levels(self.names, self._model_edges())
        return [
            (name, dependency_counts[name], levels.get(name), name not in levels)
            for name in self.names
        ]

    def model_families(self):
        edges = []
        for version in self.trained:
            dataset_keys = [
                (entry["name"], entry["digest"])
                for entry in self._inputs(version["run_id"])
            ]
            edges += [
                (version["name"], node)
                for node in [(version["run_id"],), *filter(all, dataset_keys)]
            ]
        components = graphs.find_connected_components(self.names, edges)
        for name in self.names:
            family = components[name] & self.names
            yield name, min(family), len(family)
