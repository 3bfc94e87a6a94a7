"""Packing of whole documents: nothing lost or cut without need, and few sequences."""

import numpy as np
import pytest
from oppscore.llm import best_fit, catalog
from tokenizers import Tokenizer


def best_fit_decreasing(lengths, capacity: int) -> int:
    """Sequences that packing one document after the other needs, the longest first."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is None:
            room = capacity
        else:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def check_places(plan: best_fit.Plan, lengths: np.ndarray, capacity: int) -> None:
    order = np.argsort(lengths, kind="stable")
    numbers = np.empty(len(lengths), np.int64)
    numbers[order] = np.arange(len(lengths)) - np.searchsorted(lengths[order], lengths[order])
    sequence, offset = plan.locate(lengths, numbers)
    ends = {}
    for s, at, length in sorted(zip(sequence.tolist(), offset.tolist(), lengths.tolist(), strict=True)):
        assert at == ends.get(s, 0)
        ends[s] = at + length
    assert len(ends) == plan.sequences and max(ends.values()) <= capacity


@pytest.mark.parametrize("low, high, n", [(1, 101, 900), (25, 60, 700), (34, 36, 50), (3, 4, 1), (100, 101, 9), (7, 40, 12)])
def test_plans_need_no_more_sequences_than_one_by_one(low, high, n):
    lengths = np.random.default_rng(n).integers(low, high, n)
    counts = {int(length): int((lengths == length).sum()) for length in set(lengths.tolist())}
    for short in (*best_fit.SHORT, 0.3):
        check_places(best_fit.Plan(counts, 100, short), lengths, 100)
    best = best_fit.best_plan(counts, 100).sequences
    assert -(-int(lengths.sum()) // 100) <= best <= best_fit_decreasing(lengths.tolist(), 100)


def test_rounded_groups_beat_one_by_one():
    """Three of 26 to 40 often fill a sequence, which greedy packing misses."""
    lengths = np.random.default_rng(4).integers(260, 400, 4000)
    counts = {int(length): int((lengths == length).sum()) for length in set(lengths.tolist())}
    plan = best_fit.Plan(counts, 1000, 1 / 16)
    check_places(plan, lengths, 1000)
    assert plan.sequences < best_fit_decreasing(lengths.tolist(), 1000)


def test_pieces_hold_every_token_once(spark, odd_docs, no_docs):
    definition = catalog.tokenizer_definition()
    rows = best_fit.pack(odd_docs, definition, length=64, end_id=1).collect()
    tokenizer, got, sequences = Tokenizer.from_str(definition), {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece, r.sequence_id)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.length == len(ids) and row.start == 64 * row.piece
        got.setdefault((row.doc_id, row.piece), []).append(ids)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc in odd_docs.dropDuplicates(["doc_id"]).collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        copies = odd_docs.where(f"doc_id = {doc.doc_id}").count()
        for piece, at in enumerate(range(0, len(ids), 64)):
            assert got.pop((doc.doc_id, piece)) == [ids[at : at + 64]] * copies
    assert not got
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places)]).tolist()[:-1]
        assert sum(n for _, n in places) <= 64
    assert best_fit.pack(no_docs, definition).count() == 0
