"""Validate JSON values against JSON schemas, both stored as variants, with Spark built-ins.

Schemas are passed as data, so one expression handles a catalogue of any size. These keywords are
supported at any depth: ``type``, ``enum``, ``const``, ``minimum``, ``maximum``, ``minLength``,
``maxLength``, ``pattern``, ``items``, ``minItems``, ``maxItems``, ``properties``, ``required`` and
``additionalProperties``. The schema ``false`` rejects every value.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_size,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_like,
    sequence,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

_OBJECT_DDL = "map<string, variant>"
_ARRAY_DDL = "array<variant>"
_NODES_DDL = "array<struct<path: string, value: variant, json: string, rules: map<string, variant>>>"
_STATE_DDL = f"struct<nodes: {_NODES_DDL}, found: array<string>>"


def violations(value: Column, schema: Column, depth: Column) -> Column:
    """Return the violations in ``value`` as sorted ``keyword:path`` strings, e.g. ``type:$.days[0]``.

    The value is traversed breadth-first down to ``depth``, the schema's ``get_nesting_depth``. A
    null value or schema produces no violations.
    """

    def validate_level(state: Column, _level: Column) -> Column:
        child_nodes = flatten(transform(state["nodes"], _get_child_nodes))
        all_violations = concat(
            state["found"], flatten(transform(state["nodes"], _find_violations))
        )
        return struct(child_nodes.alias("nodes"), all_violations.alias("found"))

    initial_state = struct(array(_build_node(lit("$"), value, schema)), array()).cast(
        _STATE_DDL
    )
    levels = sequence(lit(0), zeroifnull(depth))
    return aggregate(
        levels, initial_state, validate_level, lambda state: array_sort(state["found"])
    )


def get_nesting_depth(schema: Mapping | bool) -> int:
    """Return the maximum depth of the subschemas nested in ``schema``."""
    if isinstance(schema, bool):
        return 0
    subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    subschemas += schema.get("properties", {}).values()
    return max(
        (1 + get_nesting_depth(subschema) for subschema in subschemas), default=0
    )


def _build_node(path: Column, value: Column, schema: Column) -> Column:
    """Bundle a value with its JSON text and rules by keyword, so each is computed only once."""
    false_schema_rules = when(
        ~_try_cast_variant(schema, "boolean"), create_map(lit("unexpected"), schema)
    )
    return struct(
        path.alias("path"),
        value.alias("value"),
        to_json(value).alias("json"),
        coalesce(_try_cast_variant(schema, _OBJECT_DDL), false_schema_rules).alias(
            "rules"
        ),
    )


def _get_child_nodes(node: Column) -> Column:
    """Return nodes for the object members or array elements that have a subschema."""
    properties = _get_keyword_value(node, "properties", _OBJECT_DDL)
    members = transform(
        map_entries(_try_cast_variant(node["value"], _OBJECT_DDL)),
        lambda member: _build_node(
            concat_ws(".", node["path"], member["key"]),
            member["value"],
            coalesce(properties[member["key"]], node["rules"]["additionalProperties"]),
        ),
    )
    elements = transform(
        _try_cast_variant(node["value"], _ARRAY_DDL),
        lambda element, index: _build_node(
            format_string("%s[%d]", node["path"], index),
            element,
            node["rules"]["items"],
        ),
    )
    children = coalesce(members, elements, array())
    return F.filter(children, lambda child: child["rules"].isNotNull())


def _find_violations(node: Column) -> Column:
    """Return a node's violations, checking only its schema's keywords that apply to its type."""
    json_text = node["json"]
    string_value = when(
        json_text.startswith('"'), _try_cast_variant(node["value"], "string")
    )
    numeric_value = when(json_text.rlike(r"^[-\d]"), json_text.cast("double"))
    members = _try_cast_variant(node["value"], _OBJECT_DDL)
    elements = _try_cast_variant(node["value"], _ARRAY_DDL)
    json_type = (
        when(json_text.startswith('"'), "string")
        .when(json_text.startswith("{"), "object")
        .when(json_text.startswith("["), "array")
        .when(json_text.isin("true", "false"), "boolean")
        .when(json_text == "null", "null")
        .when(json_text.isNotNull(), "number")
    )
    allowed_types = _get_keyword_value(node, "type", "string")
    is_allowed_integer = allowed_types.contains("integer") & (
        numeric_value % 1
    ).eqNullSafe(0)
    enum_values = transform(
        _get_keyword_value(node, "enum", _ARRAY_DDL),
        lambda enum_value: to_json(enum_value),
    )
    violation_conditions = {
        "type": ~(allowed_types.contains(json_type) | is_allowed_integer),
        "enum": ~array_contains(enum_values, json_text),
        "const": to_json(node["rules"]["const"]) != json_text,
        "minimum": numeric_value < _get_keyword_value(node, "minimum", "double"),
        "maximum": numeric_value > _get_keyword_value(node, "maximum", "double"),
        "minLength": length(string_value)
        < _get_keyword_value(node, "minLength", "int"),
        "maxLength": length(string_value)
        > _get_keyword_value(node, "maxLength", "int"),
        "pattern": ~regexp_like(
            string_value, _get_keyword_value(node, "pattern", "string")
        ),
        "minItems": array_size(elements) < _get_keyword_value(node, "minItems", "int"),
        "maxItems": array_size(elements) > _get_keyword_value(node, "maxItems", "int"),
    }

    def is_violated(keyword: Column) -> Column:
        case_expr = when(keyword == "unexpected", True)
        for name, condition in violation_conditions.items():
            case_expr = case_expr.when(keyword == name, condition)
        return case_expr

    keyword_violations = transform(
        F.filter(map_keys(node["rules"]), is_violated),
        lambda keyword: concat_ws(":", keyword, node["path"]),
    )
    missing_keys = array_except(
        _get_keyword_value(node, "required", "array<string>"), map_keys(members)
    )
    required_violations = transform(
        missing_keys, lambda key: format_string("required:%s.%s", node["path"], key)
    )
    return concat(
        coalesce(keyword_violations, array()), coalesce(required_violations, array())
    )


def _get_keyword_value(node: Column, keyword: str, data_type: str) -> Column:
    return _try_cast_variant(node["rules"][keyword], data_type)


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)
