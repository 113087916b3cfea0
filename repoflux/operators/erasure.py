"""Find and remove the records of one owner account, also inside landed response texts.

A record belongs to the account if it has the account's id or, without an owner id, one
of the account's logins in any case. Response texts are edited only where a record has
to go: the text around it stays as it was landed, to the last digit and space, which
decoding and encoding the JSON again would not ensure.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = re.compile(r"[ \t\r\n]*")
_DECODER = json.JSONDecoder(strict=False)


def owned_by(owner_id: Column, login: Column, account: int, logins: Iterable[str]) -> Column:
    """Whether a record with this owner is the account's; never NULL."""
    known = F.lower(login).isin([name.lower() for name in logins])
    return F.coalesce((owner_id == account) | (owner_id.isNull() & known), F.lit(False))


def with_item_texts(pages: DataFrame) -> DataFrame:
    """Add ``item_texts``, the elements of ``items`` in each response; NULL without such a list."""
    wrapped = F.concat(F.lit("["), "body", F.lit("]"))  # text after the object makes it invalid
    bodies = F.from_json(wrapped, "array<struct<items: array<string>>>")
    only = F.when(F.size("_bodies") == 1, F.get("_bodies", F.lit(0))["items"])
    return pages.withColumn("_bodies", bodies).withColumn("item_texts", only).drop("_bodies")


def _is_record(item: Column) -> Column:
    return F.coalesce(item.startswith("{"), F.lit(False))


def _owner(item: Column) -> Column:
    """The owner of a record; NULL for an element that is none."""
    return F.from_json(item, "owner struct<login: string, id: bigint>")["owner"]


def page_logins(pages: DataFrame, account: int) -> DataFrame:
    """All logins that occur with the account's id in landed responses."""
    mentioning = pages.where(F.col("body").contains(str(account)))
    items = with_item_texts(mentioning).select(F.explode("item_texts").alias("item"))
    owners = items.select(_owner(F.col("item")).alias("owner"))
    return owners.where(F.col("owner.id") == account).select("owner.login")


def cut_items(body: str, positions: Iterable[int]) -> str:
    """``body`` without the elements of its list ``items`` at these positions."""

    def skip(at: int) -> int:
        return _SPACE.match(body, at).end()

    at, key = skip(0), None
    while key != "items":  # each key follows "{" or ","
        key, at = _DECODER.raw_decode(body, skip(at + 1))
        at = skip(skip(at) + 1)
        if key != "items":
            at = skip(_DECODER.raw_decode(body, at)[1])
    gone, spans = set(positions), []
    start = end = skip(at + 1)
    while body[end] != "]":
        begin = skip(end + 1) if spans else end
        end = _DECODER.raw_decode(body, begin)[1]
        spans.append((begin, end))
        end = skip(end)
    kept = [i for i in range(len(spans)) if i not in gone]
    parts = [body[:start]]
    for i in kept:
        # What stands before an element, comma included, stays with it unless it is now first.
        parts.append(body[spans[i - 1][1] if i != kept[0] else spans[i][0] : spans[i][1]])
    return "".join([*parts, body[spans[-1][1] if spans else end :]])


@F.pandas_udf(T.StringType())
def _cut_items(bodies: pd.Series, positions: pd.Series) -> pd.Series:
    return pd.Series([b if b is None else cut_items(b, p) for b, p in zip(bodies, positions)], dtype=object)


def mark_page_records(pages: DataFrame, account: int, logins: Iterable[str]) -> DataFrame:
    """Add ``records``, how many each response has, and ``gone``, the positions of the account's."""
    logins = list(logins)
    text = F.lower("body")
    # Letters can be written as \\u0061, so such texts are always looked into.
    mentions = text.contains(str(account)) | text.contains("\\u")
    for login in logins:
        mentions = mentions | text.contains(login.lower())

    def position(owner: Column, at: Column) -> Column:
        return F.when(owned_by(owner["id"], owner["login"], account, logins), at)

    texts = with_item_texts(pages).withColumn("_owners", F.when(mentions, F.transform("item_texts", _owner)))
    return (
        texts.withColumn("records", F.coalesce(F.size(F.filter("item_texts", _is_record)), F.lit(0)))
        .withColumn("gone", F.coalesce(F.array_compact(F.transform("_owners", position)), F.array().cast("array<int>")))
        .drop("item_texts", "_owners")
    )


def erase_from_pages(marked: DataFrame) -> DataFrame:
    """The landed responses without the records found by :func:`mark_page_records`."""
    some = F.size("gone") > 0
    # Only texts to be edited go to Python.
    edited = _cut_items(F.when(some, F.col("body")), F.col("gone"))
    return marked.withColumn("body", F.when(some, edited).otherwise(F.col("body"))).drop("records", "gone")
