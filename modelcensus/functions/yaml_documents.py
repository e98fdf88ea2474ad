"""Parse a run's two YAML documents, the model manifest and the feature spec, into typed columns.

Spark has no YAML reader, so this module runs Python Arrow UDFs on the executors. The UDFs only
extract fields; Spark expressions interpret them. Aliases and merge keys are expanded only for the
extracted fields, so other keys cannot make a document expensive or unreadable. The module is
pickled by value with each task and imports nothing from the package, so executors need only
PyYAML and PyArrow.
"""

import json
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import yaml
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNATURE_TYPE = pa.list_(pa.struct({"name": pa.string(), "type": pa.string()}))
MANIFEST_TYPE = pa.struct(
    {
        "readable": pa.bool_(),
        "signature_inputs": pa.string(),
        "signature_outputs": pa.string(),
        "flavors": pa.list_(pa.string()),
        "loader_module": pa.string(),
        "loader_readable": pa.bool_(),
        "signature_inputs_listed": SIGNATURE_TYPE,
        "signature_outputs_listed": SIGNATURE_TYPE,
        "problem": pa.string(),
    }
)
INPUT_COLUMN_TYPE = pa.struct(
    {
        "column_name": pa.string(),
        "source": pa.string(),
        "table_name": pa.string(),
        "feature_name": pa.string(),
        "lookup_keys": pa.list_(pa.string()),
    }
)
FEATURE_SPEC_TYPE = pa.struct(
    {
        "readable": pa.bool_(),
        "tables": pa.list_(pa.string()),
        "lists_columns": pa.bool_(),
        "input_columns": pa.list_(INPUT_COLUMN_TYPE),
        "problem": pa.string(),
    }
)

# Aliases may expand an extracted field up to this many characters plus a multiple of the document
# size. A larger field becomes null, with ``problem`` set to ``field_expands_without_end``.
BASE_FIELD_BUDGET = 2**20
MAX_FIELD_EXPANSION = 100

# Parse time is quadratic in the bracket nesting depth. A document that exceeds this limit is
# rejected, with ``problem`` set to ``brackets_without_end``.
MAX_OPEN_BRACKETS = 20_000

YamlLoader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)

# Standard YAML tags. A key with the merge tag includes the entries of other mappings.
YAML_TAG_PREFIX = "tag:yaml.org,2002:"
TEXT_TAG, MERGE_TAG, VALUE_TAG = (
    YAML_TAG_PREFIX + name for name in ("str", "merge", "value")
)
COLLECTION_TYPES = {
    yaml.MappingStartEvent: (
        dict,
        {None, "!", YAML_TAG_PREFIX + "map", YAML_TAG_PREFIX + "set"},
    ),
    yaml.SequenceStartEvent: (
        list,
        {None, "!", *(YAML_TAG_PREFIX + n for n in ("seq", "omap", "pairs"))},
    ),
}
MERGE_KEY = ("<<",)


def read_manifest(content: Column | str) -> Column:
    """Parse the bytes of a model manifest into a ``MANIFEST_TYPE`` struct.

    ``loader_readable`` means the loader's parent sections are well-formed, so a null
    ``loader_module`` reflects the manifest's content. A non-empty signature that is not a mapping
    makes every field except ``readable`` null. Signature inputs or outputs that are YAML lists
    also populate the matching ``_listed`` field.
    """
    return _parse_yaml_column(content, manifest_fields, MANIFEST_TYPE)


def read_feature_spec(content: Column | str) -> Column:
    """Parse the bytes of a feature spec into a ``FEATURE_SPEC_TYPE`` struct.

    Missing values get their defaults while explicit nulls stay null, including ``input_columns``.
    """
    return _parse_yaml_column(content, feature_spec_fields, FEATURE_SPEC_TYPE)


class _ResourceLimitError(Exception):
    """Raised when processing would take excessive time or memory for the document's size."""


class YamlDocument:
    """A parsed YAML file with aliases kept as shared references and merge keys unresolved."""

    def __init__(self, text: str):
        self.size, self.budget, self.problem = 0, 0, None
        (self.root,) = self._parse(YamlLoader(text))
        if not isinstance(self.root, dict):
            raise yaml.YAMLError("the top level is no mapping")

    def _parse(self, parser: YamlLoader) -> list:
        anchors = {}
        stack = []
        items = []
        bracket_depth = 0
        while event := parser.get_event():
            event_type = type(event)
            if event_type is yaml.ScalarEvent:
                is_key = (
                    bool(stack) and type(stack[-1][-1]) is dict and not len(items) % 2
                )
                items.append(_construct_scalar(parser, event, is_key))
                self.size += len(event.value)
            elif event_type is yaml.AliasEvent:
                items.append(anchors[event.anchor])
                continue
            elif event_type in COLLECTION_TYPES:
                collection_type, allowed_tags = COLLECTION_TYPES[event_type]
                if event.tag not in allowed_tags:
                    raise yaml.YAMLError(f"the tag {event.tag} is not plain data")
                if (
                    bracket_depth := bracket_depth + bool(event.flow_style)
                ) > MAX_OPEN_BRACKETS:
                    raise _ResourceLimitError
                items.append(collection_type())
            else:
                if isinstance(event, yaml.CollectionEndEvent):
                    _populate_collection(stack[-1][-1], items)
                    items = stack.pop()
                    bracket_depth = max(bracket_depth - 1, 0)
                continue
            self.size += 1
            if event.anchor in anchors:
                raise yaml.YAMLError(f"the anchor {event.anchor} is defined twice")
            if event.anchor is not None:
                anchors[event.anchor] = items[-1]
            if event_type is not yaml.ScalarEvent:
                stack.append(items)
                items = []
        return items

    def field(self, build: Callable[..., Any], *args: Any) -> Any:
        """Return ``build(*args)``, or None if it exceeds the field's expansion budget."""
        self.budget = BASE_FIELD_BUDGET + MAX_FIELD_EXPANSION * self.size
        try:
            return build(*args)
        except _ResourceLimitError:
            self.problem = "field_expands_without_end"
            return None

    def _spend(self, num_chars: int) -> None:
        self.budget -= num_chars + 1
        if self.budget < 0:
            raise _ResourceLimitError

    def mapping(self, value: Any) -> dict | None:
        """Resolve a mapping's merge keys, putting merged entries first; None for non-mappings."""
        if not isinstance(value, dict):
            return None
        self._spend(len(value))
        if MERGE_KEY not in value:
            return value
        # Explicit entries override merged ones, and earlier merge sources override later ones.
        sources, stack = {}, [value]
        while stack:
            if id(source := stack.pop()) not in sources:
                sources[id(source)] = source
                stack += reversed(source.get(MERGE_KEY, ()))
                self._spend(len(source) + len(source.get(MERGE_KEY, ())))
        entries = {
            key: item for s in reversed(sources.values()) for key, item in s.items()
        }
        del entries[MERGE_KEY]
        return entries

    def listed_items(self, entries: Any) -> Iterator[tuple[Any, Any]]:
        """Yield the key-value pairs of every mapping in a list."""
        for entry in entries if isinstance(entries, list) else ():
            yield from (self.mapping(entry) or {}).items()

    def string(self, value: Any) -> str | None:
        """Return the value if it is a string, otherwise None."""
        return self.text(value) if isinstance(value, str) else None

    def text(self, value: Any) -> str | None:
        """Return strings and None unchanged, and serialize anything else to compact JSON."""
        if value is None or isinstance(value, str):
            self._spend(len(value or ""))
            return value
        # Serialized fragments are wrapped in tuples on the stack, since no YAML value is a tuple.
        fragments, stack = [], [value]
        while stack:
            item = stack.pop()
            if isinstance(item, list):
                parts = [part for element in item for part in ((",",), element)]
                stack += reversed([("[",), *parts[1:], ("]",)])
            elif (entries := self.mapping(item)) is not None:
                parts = [
                    p
                    for key, v in entries.items()
                    for p in ((",",), (_format_json_key(key),), v)
                ]
                stack += reversed([("{",), *parts[1:], ("}",)])
            else:
                fragments.append(item[0] if isinstance(item, tuple) else _json(item))
                self._spend(len(fragments[-1]))
        return "".join(fragments)


def _construct_scalar(parser: YamlLoader, event: yaml.ScalarEvent, is_key: bool) -> Any:
    tag = event.tag
    if tag is None or tag == "!":
        if event.value[:1] not in YamlLoader.yaml_implicit_resolvers:
            return event.value
        tag = parser.resolve(yaml.ScalarNode, event.value, event.implicit)
    if tag == TEXT_TAG or (is_key and tag == VALUE_TAG):
        return event.value
    if is_key and tag == MERGE_TAG:
        return MERGE_KEY
    return parser.construct_object(yaml.ScalarNode(tag, event.value), deep=True)


def _populate_collection(collection: list | dict, items: list) -> None:
    if isinstance(collection, list):
        collection += items
        return
    for key, value in zip(items[::2], items[1::2], strict=True):
        if key == MERGE_KEY:
            value = (value if isinstance(value, list) else [value]) + collection.get(
                MERGE_KEY, []
            )
            if not all(isinstance(source, dict) for source in value):
                raise yaml.YAMLError("only mappings can be merged")
        collection[key] = value


def _json(scalar: Any) -> str:
    return json.dumps(scalar, ensure_ascii=False, default=str)


def _format_json_key(key: Any) -> str:
    serialized = _json(key)
    return f"{serialized}:" if serialized.startswith('"') else f'"{serialized}":'


def extract_yaml_fields(
    content: bytes | None, extractor: Callable[[YamlDocument], dict]
) -> dict:
    """Parse UTF-8 YAML and return the extracted fields, plus ``readable`` and ``problem``."""
    try:
        document = YamlDocument((content or b"").decode())
        return {"readable": True, **extractor(document), "problem": document.problem}
    except _ResourceLimitError:
        return {"readable": False, "problem": "brackets_without_end"}
    except (
        yaml.YAMLError,
        ValueError,
        LookupError,
        TypeError,
        AttributeError,
        OverflowError,
    ):
        # A scalar that is invalid for its tag, such as a date with day 45, can raise any of these.
        return {"readable": False, "problem": "no_yaml_mapping"}


def _parse_yaml_column(
    content: Column | str,
    extractor: Callable[[YamlDocument], dict],
    arrow_type: pa.StructType,
) -> Column:
    def read_yaml(files: pa.Array) -> pa.Array:
        return pa.array(
            [extract_yaml_fields(file, extractor) for file in files.to_pylist()],
            arrow_type,
        )

    # Spark would inline a deterministic UDF into every filter on its result, parsing files twice.
    return arrow_udf(read_yaml, from_arrow_type(arrow_type)).asNondeterministic()(
        content
    )


def manifest_fields(document: YamlDocument) -> dict:
    """Extract the ``MANIFEST_TYPE`` fields present in a document."""

    def resolve_section(value: Any) -> dict | None:
        return document.field(document.mapping, value)

    def extract_columns(schema: list) -> list:
        return [
            entry and {key: document.string(entry.get(key)) for key in ("name", "type")}
            for entry in map(document.mapping, schema)
        ]

    manifest = resolve_section(document.root) or {}
    fields = {}
    if (signature := resolve_section(manifest.get("signature") or {})) is None:
        return fields
    for name in ("inputs", "outputs"):
        fields[f"signature_{name}"] = document.field(
            document.text, schema := signature.get(name)
        )
        if isinstance(schema, list):
            fields[f"signature_{name}_listed"] = document.field(extract_columns, schema)
    if (flavors := resolve_section(manifest.get("flavors", {}))) is not None:
        fields["flavors"] = document.field(list, map(document.text, flavors)) or None
        if (pyfunc := resolve_section(flavors.get("python_function", {}))) is not None:
            fields["loader_module"] = document.field(
                document.string, pyfunc.get("loader_module")
            )
            fields["loader_readable"] = True
    return fields


def feature_spec_fields(document: YamlDocument) -> dict:
    """Extract the ``FEATURE_SPEC_TYPE`` fields from a document."""
    text = document.text

    def parse_input_column(name: Any, overrides: dict) -> dict:
        settings = {"table_name": "", "feature_name": name, "lookup_key": []}
        settings |= document.mapping(overrides)
        if (keys := settings["lookup_key"]) is not None:
            keys = [text(key) for key in (keys if isinstance(keys, list) else [keys])]
        fields = {
            key: text(settings.get(key))
            for key in ("source", "table_name", "feature_name")
        }
        return {"column_name": text(name), **fields, "lookup_keys": keys}

    spec = document.field(document.mapping, document.root) or {}
    raw_columns = spec.get("input_columns", ())
    tables = (text(name) for name, _ in document.listed_items(spec.get("input_tables")))
    columns = (
        parse_input_column(*item)
        for item in document.listed_items(raw_columns)
        if isinstance(item[1], dict)
    )
    return {
        "tables": document.field(list, tables),
        "lists_columns": isinstance(raw_columns, list),
        "input_columns": None if raw_columns is None else document.field(list, columns),
    }
