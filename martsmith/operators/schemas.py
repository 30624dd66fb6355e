"""Schema drift handling: merge differing schemas and cast each table to the merged schema."""

import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    to_json,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from martsmith.functions.text import quoted

# Decimal precision required by each integer type.
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_PRECISION = 38
_EXACT_AS_DOUBLE = {ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()}
_NESTED_TYPES = StructType | ArrayType | MapType
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normalize_column_name(name: str) -> str:
    """Lowercase ASCII letters for column matching, leaving all other characters unchanged."""
    return name.translate(_ASCII_LOWER)


def merge_schemas(schemas: Sequence[StructType]) -> StructType:
    """Merge columns by normalized name, in order of first appearance, giving each its ``common_type``."""
    return StructType(
        [
            StructField(name, common_type(dtypes))
            for name, dtypes in _group_types_by_name(schemas).items()
        ]
    )


def common_type(types: Sequence[DataType]) -> DataType:
    """Return the narrowest type that represents all ``types`` losslessly, falling back to string.

    Integers and decimals are widened, dates are promoted to timestamps, and nested types are merged recursively.
    """
    dtypes = _get_distinct_types(types)
    if not dtypes:
        return NullType()
    if all(isinstance(dtype, StructType) for dtype in dtypes):
        return merge_schemas(dtypes)
    if all(isinstance(dtype, ArrayType) for dtype in dtypes):
        return ArrayType(common_type([dtype.elementType for dtype in dtypes]))
    if all(isinstance(dtype, MapType) for dtype in dtypes):
        return MapType(
            *map(
                common_type,
                zip(*((dtype.keyType, dtype.valueType) for dtype in dtypes)),
            )
        )
    return dtypes[0] if len(dtypes) == 1 else _widen_types(dtypes)


def conflicts(schemas: Sequence[StructType]) -> list[str]:
    """Return the sorted column names and dotted field paths whose incompatible types fall back to string."""
    return sorted(
        {path.removeprefix(".") for path in _find_conflicting_paths(schemas, "")}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to a schema with equal or wider types. Missing columns are null and extra columns are dropped."""
    source_fields = {
        normalize_column_name(field.name): (col(quoted(field.name)), field.dataType)
        for field in df.schema
    }
    return df.select(*_conform_fields(source_fields, schema))


def _group_types_by_name(schemas: Sequence[StructType]) -> dict[str, list[DataType]]:
    types: dict[str, list[DataType]] = {}
    for field in (field for schema in schemas for field in schema):
        types.setdefault(normalize_column_name(field.name), []).append(field.dataType)
    return types


def _get_distinct_types(types: Sequence[DataType]) -> list[DataType]:
    return [dtype for dtype in dict.fromkeys(types) if dtype != NullType()]


def _widen_types(dtypes: list[DataType]) -> DataType:
    if all(dtype in _INTEGER_PRECISION for dtype in dtypes):
        return max(dtypes, key=_INTEGER_PRECISION.get)
    decimals = [
        (
            DecimalType(_INTEGER_PRECISION[dtype], 0)
            if dtype in _INTEGER_PRECISION
            else dtype
        )
        for dtype in dtypes
    ]
    if all(isinstance(dtype, DecimalType) for dtype in decimals):
        scale = max(dtype.scale for dtype in decimals)
        precision = scale + max(dtype.precision - dtype.scale for dtype in decimals)
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_PRECISION
            else StringType()
        )
    if set(dtypes) <= _EXACT_AS_DOUBLE:
        return DoubleType()
    timestamp_types = (
        dtype
        for dtype in (TimestampNTZType(), TimestampType())
        if set(dtypes) == {DateType(), dtype}
    )
    return next(timestamp_types, StringType())


def _find_conflicting_paths(types: Sequence[DataType], path: str) -> Iterator[str]:
    dtypes = _get_distinct_types(types)
    merged_type = common_type(types)
    if isinstance(merged_type, StructType):
        for name, field_types in _group_types_by_name(dtypes).items():
            yield from _find_conflicting_paths(field_types, f"{path}.{name}")
    elif isinstance(merged_type, ArrayType):
        yield from _find_conflicting_paths(
            [dtype.elementType for dtype in dtypes], path
        )
    elif isinstance(merged_type, MapType):
        for child_types in zip(*((dtype.keyType, dtype.valueType) for dtype in dtypes)):
            yield from _find_conflicting_paths(child_types, path)
    elif len(dtypes) > 1 and merged_type == StringType():
        yield path


def _conform_fields(
    source_fields: dict[str, tuple[Column, DataType]], schema: StructType
) -> Iterator[Column]:
    for field in schema:
        value, source_type = source_fields.get(
            normalize_column_name(field.name), (lit(None), NullType())
        )
        yield _cast_value(value, source_type, field.dataType).alias(field.name)


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        source_fields = {
            normalize_column_name(field.name): (value[field.name], field.dataType)
            for field in source_type
        }
        return when(
            value.isNotNull(), struct(*_conform_fields(source_fields, target_type))
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda element: _cast_value(
                element, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, MapType) and isinstance(target_type, MapType):
        value = transform_keys(
            value, lambda k, _: _cast_value(k, source_type.keyType, target_type.keyType)
        )
        return transform_values(
            value,
            lambda _, v: _cast_value(v, source_type.valueType, target_type.valueType),
        )
    if isinstance(source_type, _NESTED_TYPES):
        return to_json(value)
    return (
        F.hex(value)
        if source_type == BinaryType() and source_type != target_type
        else value.cast(target_type)
    )
