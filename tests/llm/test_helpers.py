import io
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewprep.llm import passages, token_files
from reviewprep.llm._tables import slices
from reviewprep.llm.packing import first_fit_decreasing
from reviewprep.llm.tokens import default_tokenizer, encoder
from reviewprep.llm.words import windows, word_hashes

TEXTS = [None, "", " \t\n", "one", "a b\nc", "  lead and  trail ", "é ü\r\nß", "don't stop 123 <|endoftext|> x", "՘ \U0001F600 z" * 3]


def test_words_match_a_plain_split():
    hashes, bounds = word_hashes(pa.array(TEXTS))
    for text, a, b in zip(TEXTS, bounds, bounds[1:]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert b - a == len(words)
        assert (word_hashes(pa.array([" ".join(words)]))[0] == hashes[a:b]).all()


def test_windows_of_short_and_long_texts():
    words, bounds = word_hashes(pa.array(["a b", "", "a b c d", "b c d"]))
    found, at, out = windows(words, bounds, 3)
    assert np.diff(out).tolist() == [1, 0, 2, 1] and at.tolist() == [0, 2, 3, 6]
    assert found[2] == found[3] and len(set(found.tolist())) == 3


def test_ids_equal_those_of_the_tokenizer():
    path = default_tokenizer()
    whole = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, encoder(path)(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=50))
def test_packed_ids_unpack(bits, ids):
    ids = np.array(ids, np.uint64).astype("<u4") & np.uint32((1 << bits) - 1)
    assert token_files.unpack(token_files.pack(ids, bits), bits, len(ids)).tolist() == ids.tolist()


def test_any_range_of_a_file_reads_back():
    out, ids = io.BytesIO(), np.arange(3 * token_files.BLOCK + 5, dtype="<u4") % 100_000
    out.close = lambda: None
    writer = token_files.Writer(out, 17)
    for doc, part in enumerate(np.array_split(ids, 7)):
        writer.add(doc, part)
    writer.close()
    source = pa.PythonFile(io.BytesIO(out.getvalue()), "r")
    reader = token_files.Reader(source)
    for a, b in ((0, 1), (65535, 65537), (5, 5), (100, len(ids)), (len(ids) - 1, len(ids))):
        assert (reader.ids(a, b) == ids[a:b]).all()
    assert np.concatenate([x for _, _, x in reader.documents()]).tolist() == ids.tolist()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=60))
def test_first_fit_decreasing_equals_the_plain_search(lengths):
    bins, offsets = first_fit_decreasing(np.array(lengths), 16)
    used = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        place = next((b for b, n in enumerate(used) if n + lengths[i] <= 16), len(used))
        used += [0] * (place == len(used))
        assert (bins[i], offsets[i]) == (place, used[place])
        used[place] += lengths[i]


@settings(max_examples=60, deadline=None)
@given(st.text("ab", max_size=9), st.text("ab", max_size=9))
def test_alignment_has_the_fewest_changes(a, b):
    table = [[i + j if not i or not j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = min(table[i - 1][j] + 1, table[i][j - 1] + 1, table[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
    steps = passages.alignment(np.array(list(a), "U1"), np.array(list(b), "U1"))
    assert (steps[:, 2] == 0).sum() == table[-1][-1]
    assert steps[:, :2].sum(axis=0).tolist() == [len(a), len(b)]


def test_exact_passages_are_found_wherever_their_parts_also_occur():
    # Made-up words, as numbers: the source has the passage, and before it the two halves swapped.
    passage = np.arange(60, dtype=np.uint64) + np.uint64(1000)
    rest = np.arange(500, 540, dtype=np.uint64)
    source = np.concatenate([passage[30:], rest[:9], passage[:30], rest[9:20], passage, rest[20:]])
    text = np.concatenate([rest[::-1][:7], passage, rest[::-1][7:]])
    assert passages.common_passages(passages.Text(text), passages.Text(source), 50, 0.8) == [(7, 67, 80, 140, 1.0)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(0, 2), max_size=60))
def test_every_common_window_lies_in_an_exact_passage(a, b):
    a, b = np.array(a, np.uint64), np.array(b, np.uint64)
    found = passages.exact_passages(passages.Text(a), passages.Text(b), 4)
    assert all((a[i:j] == b[p:q]).all() and j - i >= 4 for i, j, p, q, _ in found)
    windows = {tuple(b[k : k + 4].tolist()) for k in range(len(b) - 3)}
    common = [k for k in range(len(a) - 3) if tuple(a[k : k + 4].tolist()) in windows]
    assert all(any(i <= k and k + 4 <= j for i, j, *_ in found) for k in common)


def test_chains_rise_in_both_texts_and_use_each_seed_once():
    pairs = [(0, 50), (9, 59), (18, 68), (27, 5), (36, 14), (20, 20)]
    found = passages.chains(pairs)
    assert sorted(p for chain in found for p in chain) == sorted(pairs)
    assert [(0, 50), (9, 59), (18, 68)] in found and [(27, 5), (36, 14)] in found


def test_slices_are_small_though_only_one_of_their_columns_is_long():
    batch = pa.RecordBatch.from_pydict({"text": ["a"] * 10, "source_text": ["b" * 99] * 10})
    parts = list(slices(batch, "text", "source_text", max_bytes=200))
    assert sum(p.num_rows for p in parts) == 10 and max(p.num_rows for p in parts) <= 2
