import json
import random
import re
from functools import reduce
from itertools import permutations

import pytest
from pyspark.sql.types import StructType

from millrace.sources import text_schema
from millrace.sources.exports import with_parsed_fields
from millrace.sources.tables import create_local_dataframe
from millrace.sources.text_schema import (
    FieldNameStore,
    resolve_column_names,
    find_new_fields,
)
from millrace.sources.typed_schema import (
    InferredSchemaStore,
    infer_field_types,
    is_read_compatible,
    folder_progress_path,
    infer_schema,
    save_folder_schemas,
    wider_type,
)

PYTHON_TO_SQL_TYPES = {
    type(None): "VOID",
    bool: "BOOLEAN",
    int: "BIGINT",
    float: "DOUBLE",
    str: "STRING",
    list: "ARRAY",
    dict: "OBJECT",
}


def create_lines_df(spark, *lines):
    records = [("Users", "a.json", line) for line in lines]
    return create_local_dataframe(
        spark, records, "folder string, file_name string, line string"
    )


def test_find_new_fields_uses_only_top_level_keys_of_valid_json(spark):
    # The last two lines are intentionally malformed.
    lines = ['{"b":null,"a":{"inner":1}}', '{"A":1}', '{"cut":', '{"trailing":1} x']
    assert find_new_fields(
        with_parsed_fields(create_lines_df(spark, *lines)), known=["a"]
    ) == ["A", "b"]


def test_discovers_all_fields_in_wide_export(spark, space):
    field_names = [f"f{index:05}" for index in range(10_001)]
    wide_df = create_lines_df(spark, json.dumps(dict.fromkeys(field_names, 1)))
    assert (
        find_new_fields(with_parsed_fields(wide_df), known=field_names[:1])
        == field_names[1:]
    )
    assert text_schema.save_text_schema(wide_df, space.progress("raw")).count() == len(
        field_names
    )
    assert save_folder_schemas(wide_df, space.progress("typed")).count() == len(
        field_names
    )


def test_colliding_field_names_resolve_to_unique_columns():
    fields = ["plan", "Plan", "plan_2", "input_file_name", "", "${x}", "a.b"]
    columns = ["plan", "Plan_2", "plan_2_2", "input_file_name_2", "_", "$_x_", "a.b"]
    assert resolve_column_names(fields) == columns


def test_discovered_schemas_are_saved_for_later_loads(spark, space):
    lines_df = create_lines_df(spark, '{"b":1,"a":null}')
    text_schema.save_text_schema(lines_df, space.progress("raw"))
    FieldNameStore(spark, space.progress("raw")).add(["A", "a"])
    assert FieldNameStore(spark, space.progress("raw")).names == ["a", "b", "A"]

    save_folder_schemas(lines_df, space.progress("typed"))
    schema_store = InferredSchemaStore(
        spark, folder_progress_path(space.progress("typed"), "Users")
    )
    assert schema_store.schema.simpleString() == "struct<a:void,b:bigint>"


def test_infers_types_from_all_values(spark):
    schema = infer_schema(
        create_lines_df(
            spark,
            '{"count":1,"empty":{},"flag":true,"list":[],"mixed":1,"never":null,"ratio":1}',
            '{"list":[{"a":1},{"b":"x"}],"mixed":"1","quoted":"true","ratio":1.0}',
            '{"nested":{"VARIANT":1,"OBJECT<":"a:b"},"twice":{"a":1,"a":2},"count":"x","count":2}',
        )
    )
    assert {field.name: field.dataType.simpleString() for field in schema} == {
        "count": "bigint",
        "empty": "struct<>",
        "flag": "boolean",
        "list": "array<struct<a:bigint,b:string>>",
        "mixed": "string",
        "nested": "struct<OBJECT<:string,VARIANT:bigint>",
        "never": "void",
        "quoted": "string",
        "ratio": "double",
        "twice": "struct<>",
    }


def test_type_widening_in_any_order_matches_full_inference(spark):
    lines = [
        '{"a":null,"b":1,"c":{"x":[]},"d":1}',
        '{"a":true,"b":2.5,"c":{"x":[1]},"d":2.5}',
        '{"a":false,"b":3,"c":{"x":[1e3]},"d":[]}',
    ]
    full_schema = infer_schema(create_lines_df(spark, *lines))
    line_schemas = [infer_schema(create_lines_df(spark, line)) for line in lines]
    assert all(
        reduce(wider_type, ordering) == full_schema
        for ordering in permutations(line_schemas)
    )


@pytest.mark.parametrize(
    ("old", "new", "readable"),
    [
        ("a bigint", "a bigint, b string", True),
        ("a void", "a bigint", True),
        ("a array<struct<x: bigint>>", "a array<struct<x: bigint, y: double>>", True),
        ("a bigint", "a double", False),
        ("a struct<x: void>", "a struct<x: bigint>", False),
        ("a struct<>", "a struct<x: bigint>", False),
    ],
)
def test_only_type_changes_break_read_compatibility(spark, old, new, readable):
    assert (
        is_read_compatible(StructType.fromDDL(old), StructType.fromDDL(new)) == readable
    )


def test_inferred_types_match_python_json_on_fuzzed_lines(spark):
    def get_expected_types(line):
        try:
            parsed = json.loads(line)
        except ValueError:
            return {}
        return {
            name: PYTHON_TO_SQL_TYPES[type(value)] for name, value in parsed.items()
        }

    # Intentionally corrupt a valid JSON line with random edits.
    rng = random.Random(2)
    valid_json = (
        '{"s1":"7\\":\\u00e9","n":{"k":[10,null]},"a":-120.5e1,"t":true,"z":0,"w":300}'
    )
    lines = []
    for _ in range(1500):
        pos = rng.randrange(1, len(valid_json) + 1)
        insertion = rng.choice(["", *'{}[]",:\\09.e-\t'])
        lines.append(
            valid_json[:pos]
            + insertion
            + valid_json[pos + rng.choice([0, 0, 1, 1, 2, 9]) :]
        )

    numbered_df = create_local_dataframe(
        spark, list(enumerate(lines)), "number int, line string"
    )
    actual = [{} for _ in lines]
    for row in infer_field_types(numbered_df, by=["number"]).collect():
        type_name = re.match(r"\w+", row.variant_type)[0]
        actual[row.number][row.field] = type_name.replace("DECIMAL", "DOUBLE")
    assert actual == list(map(get_expected_types, lines))
