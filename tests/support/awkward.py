"""Generate a small registry with ties, skewed keys, dangling references and malformed documents.

All data here is synthetic, and the malformed text is intentional.
"""

import json
import math
import random
from datetime import timedelta

import yaml

from tests.support.exports import (
    FEATURE_SPEC,
    HISTORY,
    JULY,
    MANIFEST,
    Rows,
    make_artifact,
)

ABSENT = object()
JULY_MS = int(JULY.timestamp()) * 1000
DAY_MS = 86_400_000

TEXTS = [
    None,
    "",
    " edge ",
    'say "hi", twice',
    "a\nb\r\nc\rd",
    "back\\",
    "NULL",
    "é😀￮",
    "#x",
]
NAMES = ["hot", "Hot", " hot", "o'brien", 'a,"b"', "a/b", "a", "é", "é", "😀", "￮", ""]
NAMES += [f"model_{number}" for number in range(28)]
EDGE_CASE_VERSIONS = ["007", " 7 ", "+7", "-3", "0", "9" * 18]
INVALID_VERSIONS = [
    "v7",
    "7.0",
    "",
    "latest",
    "7\n",
    "\t7",
    "٧",
    "9" * 19,
    "1_0",
    "b/1",
]
STAGES = [None, "None", "Staging", "Production", "Production", "production", "Archived"]
ERRORS = [
    "",
    "TIMEOUT",
    "DENIED: " + "😀" * 300,
    "oops: lower",
    "A" * 101,
    "CODE\n",
    ": bare",
]
RUN_IDS = [f"r{number}" for number in range(220)] + ["", "R1", "r.+"]
EXPERIMENTS = ["e0"] * 6 + ["e1", "e1", "e2", "e3", "e4", "", "gone", None]
FEATURE_TABLES = [f"fs.t{number}" for number in range(14)] + ["FS.T0", ""]
LOADERS = ["pkg.feature_store.x"] * 4 + [
    "Feature_Store",
    "featureXstore",
    "plain",
    "",
    None,
    ABSENT,
]
SCORES = [
    0.5,
    0.52,
    0.55,
    0.55,
    0.6,
    0.61,
    9.0,
    -0.0,
    0.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
INVALID_YAML = [
    None,
    b"",
    b"\xff\xfe",
    b"a: [",
    b"- 1",
    b"words",
    b"a: !custom 1",
    b"a: 1\n---\nb: 2",
]


class ExportGenerator(random.Random):
    """Random row generator for a single registry export."""

    def pick(self, *options: object) -> object:
        return self.choice(options)

    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def mapping(self, entries: dict) -> dict:
        """Return the entries in random order, omitting those whose value is ABSENT."""
        present = [item for item in entries.items() if item[1] is not ABSENT]
        return dict(self.sample(present, len(present)))

    def with_repeats(self, rows: Rows) -> Rows:
        rows = rows + self.sample(rows, len(rows) // 5)
        return self.sample(rows, len(rows))

    def json_text(self, value: object) -> str:
        text = json.dumps(value, ensure_ascii=self.pick(True, False))
        malformed = [
            text[:-1],
            text + "]",
            text + ",1",
            text + " x",
            text.replace('"', "'"),
        ]
        return self.mostly(
            self.pick(text, f" {text}\n"), *malformed, "", "null", "{}", "[]", "7"
        )

    def millis(self) -> int | None:
        days = self.pick(0, 1, 30, 122, 122, 180, 181, 400)
        return self.mostly(
            JULY_MS - days * DAY_MS - self.pick(0, 0, 1, 500, 1000), None, -1
        )

    def instant(self):
        return JULY + timedelta(
            minutes=30 * self.randint(-3, 30), microseconds=self.mostly(0, 1)
        )

    def run_id(self) -> str | None:
        return self.mostly(
            self.pick("r0", *self.sample(RUN_IDS, 4)), None, "", "lost", "late"
        )

    def version_uri(self) -> str:
        return f"models:/{self.choice(NAMES)}/{self.pick(1, 1, 2, 3)}"

    def flavors(self) -> object:
        pyfunc_flavor = self.mapping(
            {"loader_module": self.choice(LOADERS), "env": "env.yaml"}
        )
        extra_flavors = {name: self.pick({}, ABSENT) for name in ("zeta", "Älpha")}
        all_flavors = self.mapping(
            {
                "python_function": self.mostly(pyfunc_flavor, None, "x", ABSENT),
                **extra_flavors,
            }
        )
        return self.mostly(all_flavors, None, {}, ["zeta"], '{"zeta": {}}', ABSENT)

    def history_entry(self) -> object:
        created_at = self.pick("2024-01-01", None, 5, ABSENT)
        entry = {"artifact_path": self.choice(TEXTS), "utc_time_created": created_at}
        entry = self.mapping(entry | {"flavors": self.flavors()})
        return self.mostly(entry, None, 3, [entry], json.dumps(entry))

    def dataset(self) -> dict:
        return {
            "name": self.mostly(f"ds{self.randrange(12)}", None, "", "DS0"),
            "digest": self.mostly(f"h{self.randrange(30)}", None, ""),
            "source_type": self.choice(TEXTS),
            "source": self.mostly("lake", self.version_uri(), None, "models:/"),
            "schema": self.choice(TEXTS),
        }

    def run_tags(self) -> dict:
        def make_dataset_entry() -> object:
            digest = self.mostly(f"h{self.randrange(3)}", None, 1, ABSENT)
            name = self.mostly(f"ds{self.randrange(3)}", None, "", 1)
            return self.mostly(
                self.mapping({"name": name, "hash": digest}), None, "ds0"
            )

        tags = {
            "mlflow.user": self.pick("ann", " ANN ", "bob", "Émile", " "),
            "mlflow.databricks.notebookPath": "/notebook",
            "mlflow.databricks.jobID": self.pick(
                "j1", "j1", "j2", f"j{self.randrange(40)}"
            ),
            "mlflow.databricks.jobRunID": f"x{self.randrange(25)}",
            "mlflow.databricks.cluster.id": self.pick(
                "c1", "c1", f"c{self.randrange(20)}"
            ),
            "mlflow.source.name": "train.py",
            "mlflow.source.type": "JOB",
            "mlflow.source.git.commit": self.pick("abc", "abc", "ABC"),
            "mlflow.source.git.branch": self.pick("main", "😀", "￮"),
            "mlflow.source.git.repoURL": "https://git.example/repo",
            "mlflow.parentRunId": self.choice(RUN_IDS),
            "mlflow.datasets": self.json_text(self.some(make_dataset_entry, 3)),
            HISTORY: self.json_text(self.some(self.history_entry, 3)),
            "note": self.choice(TEXTS),
        }
        return self.mapping(
            {key: self.mostly(value, "", None, ABSENT) for key, value in tags.items()}
        )

    def run(self, run_id: str) -> dict:
        start_time = self.millis()
        rate = self.mostly(
            self.pick("0.1", "1e-1", " 3 ", "-2"), "auto", "nan", "1e999", ".5", None
        )
        params = self.mapping(
            {"rate": rate, "depth": self.mostly("4", "", "4d", ABSENT)}
        )
        metrics = {
            "val_score": self.choice(SCORES),
            "loss": self.mostly(1e-5, 3.0, ABSENT),
        }
        default_inputs = [{"name": "ds0", "digest": None}] * self.randint(1, 2)
        return {
            "run_id": run_id,
            "experiment_id": self.choice(EXPERIMENTS),
            "artifact_uri": f"store://{run_id}/artifacts",
            "run_name": self.choice(TEXTS),
            "status": self.mostly("FINISHED", "FAILED", "FAILED", "RUNNING", None),
            "user_id": self.pick("cy", " CY", "", None),
            "start_time": start_time,
            "end_time": self.mostly(
                (start_time or 0) + self.pick(-5, 0, 1, 500, 500, 9000), None
            ),
            "lifecycle_stage": self.mostly("active", "deleted", None),
            "tags": self.mostly(self.run_tags(), None, {}),
            "params": self.mostly(params, None, {}),
            "metrics": self.mostly(self.mapping(metrics), None, {}),
            "dataset_inputs": self.pick(
                default_inputs, self.some(self.dataset, 4), None
            ),
            "fetch_error": self.mostly(None, *ERRORS),
        }

    def version(self, name: str, version_number: str) -> dict:
        run_id = self.run_id()
        model_dir = self.pick("model", "other", "other//", "deep/er", "", "Model")
        sources = [
            f"runs:/{run_id}/{model_dir}",
            f"s3://b/{run_id}/artifacts/{model_dir}",
            "runs:/r1/x",
        ]
        tags = self.some(
            lambda: {"key": self.pick("a", "A", ""), "value": self.choice(TEXTS)}, 4
        )
        return {
            "name": name,
            "version": version_number,
            "listing_pos": self.randrange(30),
            "status": self.mostly("READY", "FAILED_REGISTRATION", None),
            "description": self.choice(TEXTS),
            "source": self.mostly(self.choice(sources), self.version_uri(), None),
            "run_id": run_id,
            "run_link": self.pick(None, "", "link"),
            "creation_timestamp": self.millis(),
            "last_updated_timestamp": self.millis(),
            "current_stage": self.choice(STAGES),
            "tags": self.mostly(tags, None),
            "aliases": self.mostly(
                self.some(lambda: self.pick("best", "Best", "😀", "￮"), 2), None
            ),
        }

    def versions(self, name: str) -> Rows:
        version_numbers = [
            str(n + 1) for n in range(70 if name == "hot" else self.randrange(7))
        ]
        version_numbers += self.sample(EDGE_CASE_VERSIONS, self.pick(0, 0, 3))
        if name != "hot":
            version_numbers += self.sample(INVALID_VERSIONS, self.pick(0, 0, 0, 1, 2))
        return [
            self.version(name, version_number) for version_number in version_numbers
        ]

    def yaml_file(self, document: dict) -> bytes | None:
        dump_options = {
            "default_flow_style": self.pick(True, False),
            "line_break": self.pick("\n", "\r\n"),
        }
        text = yaml.safe_dump(
            self.mapping(document), sort_keys=False, allow_unicode=True, **dump_options
        )
        return self.mostly(text.encode(), *INVALID_YAML)

    def manifest(self) -> bytes | None:
        def make_column() -> object:
            name = self.mostly(self.pick("a", "b", "c", "d", "é"), "A", None, 1, ABSENT)
            data_type = self.mostly("long", "double", None, ABSENT)
            return self.mostly(
                self.mapping({"name": name, "type": data_type}), None, "a"
            )

        def make_schema() -> object:
            return self.mostly(
                self.json_text(self.some(make_column, 14)),
                self.some(make_column, 4),
                None,
                2,
            )

        signature = self.mapping(
            {"inputs": make_schema(), "outputs": self.mostly(make_schema(), ABSENT)}
        )
        signature = self.mostly(signature, None, {}, "", [], "oops", ["x"], ABSENT)
        return self.yaml_file(
            {"signature": signature, "flavors": self.flavors(), "other": 1}
        )

    def feature_spec(self) -> bytes | None:
        start = self.randrange(len(FEATURE_TABLES))
        table_names = FEATURE_TABLES[start : start + 3]

        def make_column() -> dict:
            lookup_keys = self.some(lambda: self.pick("id", "day", "ID"), 3)
            column_spec = {
                "source": self.mostly("feature_store", "training_data", None, ABSENT),
                "table_name": self.mostly(self.choice(table_names), None, ABSENT),
                "feature_name": self.mostly(
                    self.pick("f1", "f2", "é"), "", None, ABSENT
                ),
                "lookup_key": self.mostly(lookup_keys, "id", None, ABSENT),
            }
            return {
                self.pick("c1", "c2"): self.mostly(self.mapping(column_spec), None, "x")
            }

        tables = self.some(
            lambda: self.mostly(
                {self.choice(table_names): {}}, dict.fromkeys(table_names), "x"
            ),
            3,
        )
        columns = self.some(
            lambda: self.mostly(make_column() | make_column(), "x", None), 5
        )
        sections = {"input_tables": tables, "input_columns": columns}
        return self.yaml_file(
            {
                k: self.mostly(v, None, "x", {"x": {}}, ABSENT)
                for k, v in sections.items()
            }
        )

    def artifacts(self, run_id: str) -> Rows:
        files = {
            MANIFEST: self.mostly(self.manifest(), ABSENT),
            FEATURE_SPEC: self.pick(self.feature_spec(), self.feature_spec(), ABSENT),
            self.pick(
                "other/MLmodel", "deep/er/MLmodel", "model/mlmodel"
            ): self.manifest(),
            self.pick("weights.bin", f"old/{MANIFEST}", "../outside"): self.pick(
                b"\0\1", ABSENT
            ),
        }
        return [
            make_artifact(run_id, path, content)
            for path, content in self.mapping(files).items()
        ]

    def update(self, update_id: int) -> dict:
        name = self.pick("hot", self.choice(NAMES), self.choice(NAMES), "newcomer")
        row = self.version(name, self.mostly(str(self.randint(1, 4)), "v7", "007"))
        deleted = self.mostly(False, True)
        if deleted:
            row = {key: row[key] for key in ("name", "version", "listing_pos")}
        changed_at = self.instant()
        received_at = changed_at + timedelta(
            seconds=self.mostly(5, 3600, 3601, 400_000)
        )
        return row | {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": received_at,
            "deleted": deleted,
        }

    def fetch(self, fetch_id: int) -> dict:
        def make_pairs(key_options: list, value_options: list) -> object:
            def make_pair() -> object:
                key = self.mostly(self.choice(key_options), None, 3, ABSENT)
                return self.mostly(
                    self.mapping({"key": key, "value": self.choice(value_options)}),
                    None,
                    1,
                )

            return self.mostly(self.some(make_pair, 4), None, {"key": "x"}, ABSENT)

        run_id = self.run_id() or "late"
        info = {
            "run_id": self.mostly(run_id, "another", None, ABSENT),
            "experiment_id": self.mostly(self.choice(EXPERIMENTS), 7, ABSENT),
            "status": self.mostly("FINISHED", ["x"], True),
            "start_time": self.mostly(self.millis(), "5", 1.5, True, 2**70),
            "end_time": self.mostly(self.millis(), ABSENT),
        }
        data = {
            "tags": make_pairs(["mlflow.user", "t"], ["ann", "", None, 5, ABSENT]),
            "params": make_pairs(["p", "q", ""], ["1", None]),
            "metrics": make_pairs(
                ["val_score", "m"], [0.1, 2, 1e-7, "NaN", "-Infinity", "0.5", None]
            ),
        }
        inputs = {"dataset_inputs": self.some(lambda: {"dataset": self.dataset()}, 2)}
        run = {
            "info": self.mapping(info),
            "data": self.mapping(data),
            "inputs": inputs,
            "new": 1,
        }
        run = self.mapping(
            {key: self.mostly(value, value, "x", ABSENT) for key, value in run.items()}
        )
        return {
            "fetch_id": fetch_id,
            "run_id": run_id,
            "fetched_at": self.instant(),
            "http_status": self.pick(200, 200, 200, 200, 404, 429, None),
            "body": self.mostly(
                self.json_text({"run": run}), None, "<html>busy</html>"
            ),
        }

    def page(self, page_id: int) -> dict:
        def make_model_entry() -> object:
            name = self.mostly(self.pick(*NAMES[:20], "newcomer"), None, 4, ABSENT)
            description = self.mostly(self.choice(TEXTS), 4, {}, ABSENT)
            return self.mostly(
                self.mapping({"name": name, "description": description}), None, "hot"
            )

        models = self.mostly(
            self.some(make_model_entry, 8), None, {"name": "hot"}, "[]", ABSENT
        )
        next_token = self.pick(
            f"t{page_id + 1}", f"t{page_id + 1}", "", "never asked", ABSENT
        )
        body = self.json_text(
            self.mapping({"registered_models": models, "next_page_token": next_token})
        )
        return {
            "page_id": page_id,
            "fetched_at": self.instant(),
            "page_token": self.mostly(f"t{page_id}", None),
            "body": self.mostly(body, None),
        }

    def experiment(self, experiment_id: str) -> dict:
        tags = {
            "mlflow.ownerEmail": self.pick(" Ann ", " ", None, ABSENT),
            "_databricks_automl.table_name": self.pick("train", "train", "", ABSENT),
            "_databricks_automl.target_col": self.pick("y", "", None, ABSENT),
        }
        tags = self.mostly(self.mapping(tags), None)
        return {
            "experiment_id": experiment_id,
            "name": self.choice(TEXTS),
            "tags": tags,
        }

    def model(self, name: str) -> dict:
        list_error = None if name == "hot" else self.mostly(None, *ERRORS)
        return {
            "name": name,
            "description": self.choice(TEXTS),
            "list_error": list_error,
        }


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    generator = ExportGenerator(seed)
    artifacts = [
        row
        for run_id in [*RUN_IDS, "lost", "stray"]
        for row in generator.artifacts(run_id)
    ]
    return {
        "registered_models": [generator.model(name) for name in [*NAMES, "bare"]],
        "model_versions": [
            row for name in [*NAMES, "orphan"] for row in generator.versions(name)
        ],
        "runs": [generator.run(run_id) for run_id in RUN_IDS],
        "experiments": [
            generator.experiment(key)
            for key in ("e0", "e1", "e2", "e3", "e4", "e5", "")
        ],
        "run_artifacts": generator.with_repeats(artifacts),
        "version_updates": generator.with_repeats(
            [generator.update(key) for key in range(200)]
        ),
        "run_fetches": generator.with_repeats(
            [generator.fetch(key) for key in range(300)]
        ),
        "model_pages": generator.with_repeats(
            [generator.page(key) for key in range(40)]
        ),
    }
