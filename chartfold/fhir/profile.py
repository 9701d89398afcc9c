"""Validate Patient JSON against the full FHIR R4 definition.

Documents are traversed breadth-first. At each nesting level, object members are exploded into
rows, joined to the element definition table and validated. Members that are themselves objects
become the input for the next level.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.fhir.definitions import CALENDAR_TYPES, PRIMITIVES, TYPES
from chartfold.fhir.narrative import find_narrative_violation
from chartfold.functions import json_values as json
from chartfold.functions.text import labels_where
from chartfold.operators.frames import filter_without_pushdown, union_all
from chartfold.sources.scratch import materialize
from chartfold.sources.tables import create_local_table

# Best practice rather than a requirement: a resource should have a narrative.
_WARNINGS = ("dom-6",)


def _build_definition_table(spark: SparkSession) -> DataFrame:
    rows = []
    for parent_type, members in TYPES.items():
        for name, element in members.items():
            json_kind = (
                PRIMITIVES[element.type].json_kind
                if element.type in PRIMITIVES
                else "object"
            )
            rows.append(
                (
                    parent_type,
                    name,
                    element.type,
                    json_kind,
                    element.many,
                    element.codes.split(),
                )
            )
            if element.type in PRIMITIVES:
                # FHIR stores a primitive's id and extensions in a sibling member named _<name>.
                rows.append(
                    (parent_type, f"_{name}", "Element", "object", element.many, [])
                )
    schema = "owner string, name string, type string, wanted_kind string, many boolean, codes array<string>"
    return create_local_table(spark, rows, schema)


def _with_json_kind(values_df: DataFrame) -> DataFrame:
    """Add the JSON ``kind`` of each ``value``, plus ``members`` for objects and ``text`` for scalars."""
    value = F.col("value")
    json_kind = F.expr("""CASE WHEN members IS NOT NULL THEN 'object'
                WHEN nested IS NOT NULL THEN if(size(nested) = 0, 'empty list', 'list')
                ELSE decode(schema_of_variant(value), 'STRING', 'text', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number')
           END""")
    return (
        values_df.withColumns(
            {
                "members": json.cast_to_schema(value, "map<string,variant>"),
                "nested": json.items(value),
            }
        )
        .withColumn("kind", json_kind)
        .withColumn(
            "text",
            F.expr("if(members IS NULL AND nested IS NULL, string(value), NULL)"),
        )
    )


def _containment_violations() -> dict[str, Column]:
    """Return the violation condition for each contained-resource invariant, based on a Patient's ``members`` map."""
    schema = "id string, contained variant, meta struct<versionId string, lastUpdated string, security variant>"
    contained = json.items(F.try_element_at("members", F.lit("contained")))

    def any_contained(predicate: Callable[[Column], Column]) -> Column:
        return F.exists(
            contained,
            lambda resource: predicate(
                json.cast_to_schema(resource, f"struct<{schema}>")
            ),
        )

    def is_unreferenced(resource: Column) -> Column:
        local_reference = F.concat_ws(
            "",
            F.lit('"#'),
            json.cast_to_schema(resource, "struct<id string>").id,
            F.lit('"'),
        )
        return ~F.to_json("members").contains(local_reference) & ~F.to_json(
            resource
        ).contains('"#"')

    return {
        "dom-2": any_contained(lambda resource: json.is_present(resource.contained)),
        "dom-3": F.exists(contained, is_unreferenced),
        "dom-4": any_contained(
            lambda resource: F.coalesce(
                resource.meta.versionId, resource.meta.lastUpdated
            ).isNotNull()
        ),
        "dom-5": any_contained(
            lambda resource: json.is_present(resource.meta.security)
        ),
    }


def _object_violations() -> Column:
    """Return an array of violated object-level rules, based on the ``type`` and ``members`` columns."""
    member_names = F.map_keys("members")

    def is_type(type_name: str) -> Column:
        return F.col("type") == type_name

    def count_present(*names: str) -> Column:
        return F.size(
            F.array_intersect(member_names, F.split(F.lit(" ".join(names)), " "))
        )

    def has_any(*names: str) -> Column:
        return count_present(*names) > 0

    rules, choices = {}, {}
    for parent_type, members in TYPES.items():
        for name, element in members.items():
            if element.required:
                rules[f"required:{name}"] = is_type(parent_type) & ~has_any(
                    name, f"_{name}"
                )
            if element.choice:
                choices.setdefault((parent_type, element.choice), []).append(name)
    for (parent_type, choice), alternatives in choices.items():
        rules[f"choice:{choice}"] = is_type(parent_type) & (
            count_present(*alternatives) > 1
        )

    start, end = (
        json.text(F.try_element_at("members", F.lit(name))) for name in ("start", "end")
    )
    # If the values differ in precision, compare them at the lower precision.
    precision = F.least(F.length(start), F.length(end))
    start_after_end = F.when(
        precision > 10, start.try_cast("timestamp") > end.try_cast("timestamp")
    ).otherwise(F.left(start, precision) > F.left(end, precision))
    invariants = {
        "att-1": is_type("Attachment") & has_any("data") & ~has_any("contentType"),
        "cpt-2": is_type("ContactPoint") & has_any("value") & ~has_any("system"),
        **{
            name: is_type("Patient") & is_violated
            for name, is_violated in _containment_violations().items()
        },
        "dom-6": is_type("Patient") & ~has_any("text"),
        "ele-1": ~is_type("Patient")
        & ~is_type("Element")
        & (F.size(F.array_remove(member_names, "id")) == 0),
        "ext-1": is_type("Extension")
        & (has_any("extension") == has_any(*choices["Extension", "value"])),
        "pat-1": is_type("Patient.contact")
        & ~has_any("name", "telecom", "address", "organization"),
        "per-1": is_type("Period") & start_after_end,
    }
    return labels_where({**rules, **invariants})


def _value_violations() -> Column:
    """Return an array of violated value-level rules, based on the element definition, JSON ``kind`` and ``text``."""
    text = F.col("text")
    matches_pattern = F.coalesce(
        *[
            F.when(F.col("type") == name, text.rlike(rf"\A(?:{spec.pattern})\z"))
            for name, spec in PRIMITIVES.items()
        ]
    )
    is_invalid_date = (
        F.col("type").isin(*CALENDAR_TYPES)
        & F.substring(text, 1, 10).try_cast("date").isNull()
    )
    return labels_where(
        {
            "unknown_member": F.expr("type IS NULL"),
            "cardinality": F.expr("many != listed"),
            # Nulls are allowed as placeholders that align a primitive array with its _<name> extension array.
            "ele-1": F.expr(
                "type IS NOT NULL AND (kind = 'empty list' OR kind = 'null' AND NOT (listed AND twinned))"
            ),
            "type": F.expr(
                "kind != wanted_kind AND kind NOT IN ('null', 'empty list') AND (many OR NOT listed)"
            ),
            "format": F.expr("kind = wanted_kind")
            & (~matches_pattern | is_invalid_date),
            "value_set": F.expr(
                "kind = wanted_kind AND size(codes) > 0 AND NOT array_contains(codes, text)"
            ),
        }
    )


def _explode_members(
    objects_df: DataFrame, definitions_df: DataFrame, key: str
) -> DataFrame:
    """Explode objects into one row per member, or per item of a repeating member, joined to its definition."""
    members_df = objects_df.selectExpr(
        key,
        "path",
        "type AS owner",
        "map_keys(members) AS names",
        "explode(members) AS (name, member)",
    )
    return (
        members_df.join(F.broadcast(definitions_df), ["owner", "name"], "left")
        .withColumn("items", json.items(F.col("member")))
        .withColumn("itemized", F.expr("(many AND size(items) > 0) IS TRUE"))
        .selectExpr(
            "*", "posexplode(if(itemized, items, array(member))) AS (index, value)"
        )
        .withColumns(
            {
                "path": F.expr(
                    "concat(path, '.', name, if(itemized, concat('[', index, ']'), ''))"
                ),
                "listed": F.isnotnull("items"),
                "twinned": F.expr(
                    "startswith(name, '_') OR array_contains(names, '_' || name)"
                ),
            }
        )
    )


def _validate_values(
    values_df: DataFrame, key: str, value_rules: Column, object_rules: Column
) -> DataFrame:
    """Validate values, keeping rows that have violations, ``members`` to traverse or a ``narrative`` to check."""
    is_known_object = (F.col("kind") == "object") & F.col("type").isin(*TYPES)
    validated_df = _with_json_kind(values_df).select(
        key,
        "path",
        "type",
        F.when(is_known_object, F.col("members")).alias("members"),
        F.when(is_known_object, F.concat(value_rules, object_rules))
        .otherwise(value_rules)
        .alias("broken"),
        F.expr("if(type = 'xhtml' AND kind = 'text', text, NULL) AS narrative"),
    )
    return filter_without_pushdown(
        validated_df, "size(broken) > 0 OR members IS NOT NULL OR narrative IS NOT NULL"
    )


def validate_profile(lines_df: DataFrame, key: str, json_col: str) -> DataFrame:
    """Validate Patient JSON and return one row per line, ``path`` and violated ``rule_name``, with its ``severity``.

    Checks unknown members, cardinalities, JSON types, primitive formats, required value sets,
    choice elements, the invariants of Patient and its data types, and the narrative's XHTML.
    Does not validate contained resources against their own definitions, resolve references,
    or look up codes that require a terminology server.
    """
    definitions_df = _build_definition_table(lines_df.sparkSession)
    object_rules = _object_violations()
    value_rules = _value_violations()
    line = F.col(json_col)
    parsed_df = lines_df.select(
        key,
        F.when(json.parse_object(line, []).isNotNull(), F.try_parse_json(line)).alias(
            "value"
        ),
    )
    roots_df = parsed_df.selectExpr("*", "'Patient' AS path", "'Patient' AS type")
    level_df = _validate_values(
        roots_df, key, labels_where({"json": F.isnull("value")}), object_rules
    )
    level_dfs = []
    while True:
        level_dfs.append(materialize(level_df, "elements"))
        objects_df = level_dfs[-1].filter("members IS NOT NULL")
        if objects_df.isEmpty():
            break
        level_df = _validate_values(
            _explode_members(objects_df, definitions_df, key),
            key,
            value_rules,
            object_rules,
        )

    elements_df = union_all([df.drop("members") for df in level_dfs])
    structure_findings_df = elements_df.select(
        key, "path", F.explode("broken").alias("rule_name")
    )
    violation = find_narrative_violation(F.col("narrative")).alias("rule_name")
    xhtml_findings_df = filter_without_pushdown(
        elements_df.filter("narrative IS NOT NULL").select(key, "path", violation),
        "rule_name IS NOT NULL",
    )
    severity = F.when(F.col("rule_name").isin(*_WARNINGS), "warning").otherwise("error")
    return structure_findings_df.union(xhtml_findings_df).withColumn(
        "severity", severity
    )


def summarize_findings(findings_df: DataFrame, key: str) -> DataFrame:
    """Count ``findings`` per ``element`` and rule, using the smallest key in each group as an ``example``."""
    element = F.regexp_replace("path", r"\[[0-9]+\]", "").alias("element")
    return findings_df.groupBy(element, "rule_name", "severity").agg(
        F.count("*").alias("findings"), F.min(key).alias("example")
    )
