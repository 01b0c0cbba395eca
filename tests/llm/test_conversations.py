"""Conversation repair against a shortest-path search over all edits, on chats made up for the tests."""

import hashlib
import heapq
import random
import re

from tripmart.llm import conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
FULL = {"u": "user", "a": "assistant"}


def repair(messages):
    """(cost, audit, repaired lines) by trying edits in order of cost, then of their letters."""
    queue, done = [(0, "", 0, "", [])], set()
    while queue:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(messages) and last in ("", "a"):
            return cost, audit, lines
        options = [(3, "I", at, r, f"{FULL[r]}:") for r in "ua"]
        if at < len(messages):
            role, text, fault = messages[at]
            options.append((4, "D", at + 1, None, None))
            if fault in "-t":
                extra = 3 * (fault == "t")
                options += [(extra, "K", at + 1, role[:1], f"{role}:{text}")] + [(3 + extra, "R", at + 1, r, f"{FULL[r]}:{text}") for r in "ua"]
        for more, letter, to, role, line in options:
            if role is None:
                heapq.heappush(queue, (cost + more, audit + letter, to, last, lines))
            elif (last, role) in NEXT:
                heapq.heappush(queue, (cost + more, audit + letter, to, role, [*lines, line]))


def expected(rows):
    seen, messages = set(), []
    for turn, role, text in sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, *m[1:])):
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        messages.append((role, text, "b" if not end else "d" if (role, text) in seen else "-" if end[-1] in ".!?" else "t"))
        seen.add((role, text))
    turns = {t for t, *_ in rows if t is not None}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    cost, audit, lines = repair(messages)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(sum(m[2] == f for m in messages) for f in "bdt"), illegal,
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def check(spark, chats):
    rows = [(conv, *message, "x") for conv, messages in chats.items() for message in messages]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, NUMBER string").repartition(4)
    ordered = conversations.ordered_messages(table)
    plan = conversations.plan_repairs(ordered)
    found = {r.conv_id: tuple(r)[2:] for r in plan.collect()}
    hashes = {r.conv_id: r.repaired_sha256 for r in conversations.digests(conversations.apply_repairs(ordered, plan)).collect()}
    assert set(found) == set(chats)
    for conv, messages in chats.items():
        assert (*found[conv], hashes.get(conv, hashlib.sha256(b"").hexdigest())) == expected(messages), conv


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why?", "well", "é.\n ", "\t", "", None, "☃"]
    chats = {i: [(draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))] for i in range(150)}
    chats[None] = [(0, "user", "Hi."), (1, "assistant", "Hi.")]
    chats[-1] = [(None, None, None)] * 4
    check(spark, chats)


def test_long_conversations_are_parsed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 7)
    monkeypatch.setattr(conversations, "FAN_IN", 3)
    monkeypatch.setattr(conversations, "SLICE", 10)
    draw = random.Random(5)
    long = [(t, draw.choice(["user", "assistant"]), f"{draw.randint(0, 200)}{draw.choice('.,')}") for t in range(400)]
    check(spark, {1: [(0, "user", "One.")], 2: long, 3: [(0, "user", "Same.")] * 90})


def test_no_conversations(spark):
    ordered = conversations.ordered_messages(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"))
    plan = conversations.plan_repairs(ordered)
    assert plan.count() == conversations.apply_repairs(ordered, plan).count() == 0
