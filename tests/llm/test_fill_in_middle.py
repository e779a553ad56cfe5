"""Moving middles: the boundary set, the cuts and the way back, against plain Python."""

import re
from hashlib import sha256

import numpy as np
import pytest

from auditline.llm.boundary_set import ArrayPart, BitmapPart, BoundarySet, RunPart
from auditline.llm.fill_in_middle import move_middles, restored, unit_ends

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None, "", " ", "a", " a", "a ", "a\t\n b  ", "é ü x 中文 😀", "holds <S> inside", "almost <P marker> < P>",
    "x" * 70_000 + " y", "ab c " * 40_000, "a " * 50_000, "ends with <", "<", "> a <P", "many words in a row " * 50,
]


@pytest.mark.parametrize("kind,offsets", [
    (ArrayPart, np.arange(0, 9000, 7)),
    (BitmapPart, np.flatnonzero(np.random.default_rng(1).random(65_536) < 0.5)),
    (RunPart, np.concatenate([np.arange(5, 900), np.arange(2000, 9000)])),
])
def test_containers_select(kind, offsets):
    held = BoundarySet(offsets)
    assert isinstance(held.parts[0], kind) and len(held) == len(offsets)
    assert [held.select(k) for k in range(len(offsets))] == offsets.tolist()


def test_set_over_several_parts():
    offsets = np.unique(np.random.default_rng(2).integers(0, 1 << 20, 5000))
    held = BoundarySet(offsets)
    assert len(held.parts) == 16 and [held.select(k) for k in range(len(offsets))] == offsets.tolist()
    assert len(BoundarySet(np.array([], np.int64))) == 0


@pytest.mark.parametrize("text", TEXTS[1:])
def test_units(text):
    assert unit_ends(text).tolist() == [0, *(m.end() for m in UNIT.finditer(text))]


def by_hand(doc_id: int, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_as_by_hand_and_restored(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 6)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "no id", "x")], "doc_id INT, text STRING, output STRING")
    moved = move_middles(docs)
    got = moved.select("*", restored(moved["output"], moved["form"]).alias("back")).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        if row.doc_id is None:
            assert (row.form, row.output, row.n) == ("plain", "no id", 2)
            continue
        text = rows[row.doc_id][1] or ""
        assert tuple(row)[1:6] == by_hand(row.doc_id, text) and row.back == text
    assert {row.form for row in got} == {"plain", "psm", "spm"}
    assert move_middles(docs.limit(0)).count() == 0
