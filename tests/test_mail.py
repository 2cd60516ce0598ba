"""Reading order of a mailing list against a plain search through all earlier messages."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from aquifer.plans import mail
from tests.conftest import data_root


def _expected(messages: list[tuple]) -> dict:
    """(conversation, reply_to, position) of each (mail_id, sent_at, body)."""
    written, order, replies, parent = [], sorted(messages, key=lambda m: (m[1], m[0])), defaultdict(list), {}
    for mail_id, _, body in order:
        lines = [line.strip(" \t\r") for line in (body or "").split("\n")]
        quotes = {line[1:].strip(" \t\r") for line in lines if line.startswith(">")}
        quotes = {line for line in quotes if line and not line.startswith(">")}
        shared = [(len(quotes & own), k) for k, (_, own) in enumerate(written) if quotes & own]
        parent[mail_id] = written[max(shared)[1]][0] if shared else None
        replies[parent[mail_id]].append(mail_id)
        written.append((mail_id, {line for line in lines if line and not line.startswith(">")}))
    found = {}
    for root in replies[None]:
        to_read, position = [root], 0
        while to_read:
            mail_id = to_read.pop()
            position += 1
            found[mail_id] = (root, parent[mail_id], position)
            to_read += reversed(replies[mail_id])
    return found


def _found(df) -> dict:
    return {r.mail_id: (r.conversation, r.reply_to, r.position) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_reading_order_of_the_archive(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = spark.read.parquet(os.path.join(base, "mail_messages.parquet")).select("mail_id", "sent_at", "body").collect()
    assert _found(mail.mailing_list(spark, base)) == _expected([tuple(r) for r in rows])


@pytest.mark.parametrize("combined", [8, 1])
def test_common_lines_and_long_chains(spark, scratch_dir, monkeypatch, combined):
    """Made-up mail in which most quotes are greetings; with ``combined`` 1 most messages are compared directly."""
    monkeypatch.setattr(mail, "COMMON_LINE", 3)
    monkeypatch.setattr(mail, "MOST_COMBINED", combined)
    draw = random.Random(8)
    words = ["Hi", "Thanks", "+1", "Ann", "Bo", "rare one", "rare two", ""]
    rows, start = [], dt.datetime(2026, 3, 1)
    for k in range(150):
        own, quoted = draw.sample(words, draw.randint(0, 4)), draw.sample(words, draw.randint(0, 3))
        body = "\n".join([*own, *[draw.choice([">", "> ", " >  "]) + line + "\r" for line in quoted], ">> deeper"])
        rows.append((k, start + dt.timedelta(hours=draw.randint(0, 90)), draw.choice([body, body, body, None])))
    rows += [(1000 + k, start + dt.timedelta(days=10, hours=k), f"line {k}\n> line {k - 1}") for k in range(60)]
    spark.createDataFrame(rows, "mail_id long, sent_at timestamp, body string").write.parquet(f"{scratch_dir}/mail_messages.parquet")
    assert _found(mail.mailing_list(spark, scratch_dir)) == _expected(rows)
