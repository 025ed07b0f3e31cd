"""Widening the declared document schema with fields the landing documents carry.

The merged schema of all documents comes from one aggregate,
``schema_of_variant_agg``, over the documents parsed as VARIANT: schema
inference runs as a distributed aggregation inside the JVM, with partial
merges per partition, instead of a separate inference pass over the files.
A VARIANT has a size limit; documents beyond it are parsed item by item.
Declared fields keep their declared types; new fields are added in name
order, the order JSON inference uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.schemas import document_schema

def document_texts(files: DataFrame) -> DataFrame:
    """Each loadable document of a landing listing as JSON text (``doc``): a file holds one or an array of them."""
    body = F.regexp_replace("body", "^\\uFEFF", "")
    # A blank file gives an empty array: it holds no document.
    single = F.get(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>"), F.lit(0))
    several = F.when(F.ltrim(single).startswith("["), F.from_json(single, "array<string>")).otherwise(F.array(single))
    return files.select(F.explode(several).alias("doc")).where("doc is not null")


def schema_by_items(docs: DataFrame) -> T.StructType:
    """The schema of documents read field by field and item by item, for those too large to parse as one value.

    An item that can't be parsed raises an error.
    """
    fields = docs.select(F.explode(F.from_json("doc", "map<string,string>")).alias("name", "value")).where("name <> 'tracks'")
    # A bare string isn't JSON by itself, so what doesn't parse is one.
    kind = F.expr("coalesce(schema_of_variant_agg(try_parse_json(value)), 'STRING')")
    unsure = F.expr("bool_or(value is not null and try_parse_json(value) is null)")
    top = fields.groupBy("name").agg(F.when(unsure, "STRING").otherwise(kind).alias("kind")).orderBy("name").collect()
    items = docs.select(F.explode(F.from_json("doc", "tracks struct<items array<string>>")["tracks"]["items"]).alias("item"))
    item = items.agg(F.expr("schema_of_variant_agg(parse_json(item))")).first()[0]
    found = [T.StructField(row.name, variant_schema_to_struct(row.kind)) for row in top]
    if item:
        found.append(T.StructField("tracks", T.StructType([T.StructField("items", T.ArrayType(variant_schema_to_struct(item)))])))
    return T.StructType(sorted(found, key=lambda f: f.name))


def inferred_schema(files: DataFrame) -> T.StructType | None:
    """The merged schema of every document in a landing listing, or None if there is none."""
    parsed = document_texts(files).select("doc", F.expr("try_parse_json(doc)").alias("v"))
    found = parsed.agg(F.expr("schema_of_variant_agg(v)").alias("kind"), F.count_if(F.col("v").isNull()).alias("large")).first()
    schema = variant_schema_to_struct(found.kind) if found.kind and found.kind != "VOID" else None
    if found.large:
        large = schema_by_items(parsed.where("v is null").select("doc"))
        schema = widen(schema, large) if schema else large
    return schema


def variant_schema_to_struct(text: str) -> T.DataType:
    """A VARIANT schema string as a Spark type; all-null fields become strings, as inference makes them."""
    ddl = text.replace("OBJECT<", "STRUCT<").replace(": VOID", ": STRING").replace("<VOID>", "<STRING>")
    return T.DataType.fromDDL(ddl)


def widen(declared: T.DataType, found: T.DataType) -> T.DataType:
    """``declared`` plus every field ``found`` has that it lacks, recursively."""
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        found_by_name = {f.name: f for f in found.fields}
        fields = [
            T.StructField(f.name, widen(f.dataType, found_by_name[f.name].dataType) if f.name in found_by_name else f.dataType, True)
            for f in declared.fields
        ]
        known = set(declared.fieldNames())
        added = [T.StructField(f.name, f.dataType, True) for f in found.fields if f.name not in known]
        if not added:
            return T.StructType(fields)
        return T.StructType(sorted(fields + added, key=lambda f: f.name))
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(widen(declared.elementType, found.elementType), True)
    return declared


def widened_document_schema(files: DataFrame, declared: T.StructType | None = None) -> T.StructType:
    """The declared document schema widened by the fields the landing documents carry."""
    declared = declared or document_schema()
    found = inferred_schema(files)
    if found is None:
        return declared
    result = widen(declared, found)
    assert isinstance(result, T.StructType)
    return result
