"""What landing, bronze and silver hold about one user.

A user's playlists are the documents they own, under every id that any of
these documents has. Beyond that they are named as the one who added items
to playlists of others. Landing files are read as text here: a file may hold
one document, an array of them, or one per line, and each counts.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.jsontext import BYTE_ORDER_MARK, JSON_WHITESPACE, by_file
from tracklake.schemas import PARTITION_COL

SPACE = re.compile(f"[{JSON_WHITESPACE}]*")
ADDITIONS_DDL = "array<struct<id_track:string,added_at:string>>"
DOCUMENTS_DDL = f"array<struct<id:string,owner_id:string,additions:{ADDITIONS_DDL}>>"
EXPORT_COLUMNS = ("table_name", PARTITION_COL, "file_name", "kind", "id_playlist", "id_track", "added_at")


def busiest_collaborator(bronze: DataFrame) -> str | None:
    """The user who added most items to playlists of others; of equals the one with the smallest id."""
    added = bronze.where("owner.id is not null").select(F.col("owner.id").alias("owner_id"), F.explode("tracks.items.added_by.id").alias("user"))
    top = added.where("user <> owner_id").groupBy("user").count().orderBy(F.desc("count"), "user").first()
    return top.user if top else None


def split_documents(text: str) -> tuple[bool, list[tuple[str, object]]] | None:
    """Whether a file holds an array, and each document's text and value; None if it can't be parsed."""
    decode, found = json.JSONDecoder().raw_decode, []
    skip = lambda at: SPACE.match(text, at).end()
    at = skip(len(BYTE_ORDER_MARK) if text.startswith(BYTE_ORDER_MARK) else 0)
    in_array = text.startswith("[", at)
    try:
        if in_array:
            at = skip(at + 1)
            closed = text.startswith("]", at)
            while not closed:
                value, end = decode(text, at)
                found.append((text[at:end], value))
                at = skip(end)
                closed = text.startswith("]", at)
                if not closed and not text.startswith(",", at):
                    return None
                at = at if closed else skip(at + 1)
            return None if text[at + 1:].strip(JSON_WHITESPACE) else (True, found)
        while at < len(text):
            value, end = decode(text, at)
            found.append((text[at:end], value))
            at = skip(end)
    except ValueError:
        return None
    return False, found


def _get(value: object, *path: str) -> object:
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _items(document: object) -> list:
    items = _get(document, "tracks", "items")
    return items if isinstance(items, list) else []


def documents_with_additions(body: str, user: str | None) -> Column:
    """Per document of a file its id, its owner and what the user added to it; null for a file that can't be parsed."""
    def one(text: str | None) -> list[dict] | None:
        parsed = split_documents(text or "")
        return None if parsed is None else [{
            "id": _text(_get(document, "id")), "owner_id": _text(_get(document, "owner", "id")),
            "additions": [{"id_track": _text(_get(item, "track", "id")), "added_at": _text(_get(item, "added_at"))}
                          for item in _items(document) if user is not None and _get(item, "added_by", "id") == user],
        } for _, document in parsed[1]]

    return by_file(one, DOCUMENTS_DDL)(body)


def without_user(body: str, dropped: str, user: str | None) -> Column:
    """A file's text without the documents at the ``dropped`` places and without the user's name on added items.

    Documents that don't name the user keep their text as it is.
    """
    def cleaned(text: str, document: object) -> str:
        own = [item for item in _items(document) if _get(item, "added_by", "id") == user]
        for item in own:
            item["added_by"] = None
        return json.dumps(document) if own else text

    def one(text: str, places: list[int]) -> str:
        in_array, documents = split_documents(text)
        kept = [cleaned(*pair) for place, pair in enumerate(documents) if place not in set(places)]
        return f"[{','.join(kept)}]" if in_array else "\n".join(kept)

    return by_file(one, "string")(body, dropped)


def added_by(user: str | None) -> Column:
    """The items of a bronze document that the user added."""
    return F.filter("tracks.items", lambda item: item["added_by"]["id"] == F.lit(user))


def playlists_of(user: str | None, bronze: DataFrame, landing_documents: DataFrame) -> DataFrame:
    """The ids of all documents that the user owns, in bronze or landing."""
    ids = bronze.select("id", F.col("owner.id").alias("owner_id")).unionByName(landing_documents.select("id", "owner_id"))
    return ids.where((F.col("owner_id") == F.lit(user)) & F.col("id").isNotNull()).select("id").distinct()


def broken_files_naming(parsed: DataFrame, user: str | None, playlists: DataFrame) -> DataFrame:
    """The paths of the unparsable files whose text contains the user's id or that of one of these playlists.

    An id can only stand where characters that ids consist of follow each
    other. Every stretch of that kind gives its parts as long as an id, and
    these meet the playlists in a join, however many there are.
    """
    # Few rows: as many as ids have different lengths, and different characters.
    lengths = [row[0] for row in playlists.select(F.length("id")).distinct().collect() if row[0]]
    characters = [row[0] for row in playlists.select(F.explode(F.split("id", ""))).distinct().collect() if row[0]]
    files = parsed.where("broken is not null")
    naming = files.where(F.contains("broken", F.lit(user))).select("file_path")
    if not lengths:
        return naming
    stretch = re.compile(f"[{re.escape(''.join(characters))}]{{{min(lengths)},}}")

    def parts(text: str) -> list[str]:
        return list({found[at:at + size] for found in stretch.findall(text) for size in lengths for at in range(len(found) - size + 1)})

    candidates = files.select("file_path", F.explode(by_file(parts, "array<string>")("broken")).alias("id"))
    return naming.unionByName(candidates.join(playlists, "id", "left_semi").select("file_path")).distinct()


def parsed_landing(files: DataFrame, user: str | None) -> DataFrame:
    """Per file its ``documents``, or its text as ``broken`` if it can't be parsed; parsed once and checkpointed."""
    parsed = files.select("file_path", "body", documents_with_additions("body", user).alias("documents"))
    return parsed.select("file_path", "documents", F.when(F.col("documents").isNull(), F.coalesce("body", F.lit(""))).alias("broken")).checkpoint()


def documents_of_files(parsed: DataFrame) -> DataFrame:
    """One row per document of files with ``documents``, with its place in the file."""
    return parsed.select("file_path", F.posexplode("documents").alias("place", "document")).select("file_path", "place", "document.*")


def user_data(user: str | None, landing: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Everything that the three tables hold about a user, one row per thing.

    ``kind`` is ``playlist`` for a document they own or that has the id of
    one, ``addition`` for an item they added, ``track`` for a silver row of
    one of their playlists and ``file`` for a landing file that can't be
    parsed but names them.
    """
    parsed = parsed_landing(landing, user)
    documents = documents_of_files(parsed)
    playlists = playlists_of(user, bronze, documents)
    held = documents.select(F.lit("landing").alias("table_name"), F.lit(None).cast("string").alias(PARTITION_COL),
                            F.col("file_path").alias("file_name"), "id", "owner_id", "additions").unionByName(
        bronze.select(F.lit("bronze").alias("table_name"), PARTITION_COL, "file_name", "id", F.col("owner.id").alias("owner_id"),
                      F.transform(added_by(user), lambda item: F.struct(item["track"]["id"].alias("id_track"), item["added_at"].alias("added_at"))).alias("additions")))
    marked = held.join(playlists.select("id", F.lit(True).alias("own")), "id", "left")
    missing = lambda *names: [F.lit(None).cast("string").alias(name) for name in names]
    place = ["table_name", PARTITION_COL, "file_name"]
    own = marked.where(F.col("own") | (F.col("owner_id") == F.lit(user))).select(
        *place, F.lit("playlist").alias("kind"), F.col("id").alias("id_playlist"), *missing("id_track", "added_at"))
    additions = held.select(*place, F.lit("addition").alias("kind"), F.col("id").alias("id_playlist"), F.inline("additions"))
    tracks = silver.join(playlists, silver.id_playlist == playlists.id, "left_semi").select(
        F.lit("silver").alias("table_name"), PARTITION_COL, *missing("file_name"), F.lit("track").alias("kind"), "id_playlist", "id_track", *missing("added_at"))
    broken = broken_files_naming(parsed, user, playlists).select(
        F.lit("landing").alias("table_name"), *missing(PARTITION_COL), F.col("file_path").alias("file_name"), F.lit("file").alias("kind"),
        *missing("id_playlist", "id_track", "added_at"))
    return own.unionByName(additions).unionByName(tracks).unionByName(broken).select(*EXPORT_COLUMNS)
