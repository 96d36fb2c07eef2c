"""Packing, sharding, archives and chat formatting: everything that goes in comes out again."""

import hashlib
import os
import random
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidewater.llm import chat, packing, sharding, warc

TEXTS = [None, "", " ", "a", "é 漢字 🙂 <|endoftext|>  x \n y", "same text", "same text", "word " * 3000, "a  <|endoftext|><|endoftext|>\n b <|endoftext", "a" + " " * 1_100_000 + "<|endoftext|>b", "\n" * 1_100_000, *[f"n {i} " * (i % 90) for i in range(150)]]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, size int, part int")


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(table(spark, TEXTS), path).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(TEXTS):
        ids, at = [*plain.encode(text or "", add_special_tokens=False).ids, 0], 0
        for p in sorted(pieces[i], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            assert p["ids_crc32"] == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in ids[at:at + p["length"]]))
            at += p["length"]
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for p in sorted(held, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= packing.SEQUENCE
    assert packing.pack(table(spark, []).limit(0), path).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_patterns_place_every_piece_with_little_waste(seed):
    rng = random.Random(seed)
    demand = {size: rng.randint(1, 3000) for size in rng.sample(range(1, 65), 40)}
    placed, used = defaultdict(int), 0
    for pattern, times in packing.patterns(demand, 64):
        assert sum(size * n for size, n in pattern.items()) <= 64
        used += times
        for size, n in pattern.items():
            placed[size] += n * times
    large = sum(n for size, n in demand.items() if size > 32)  # no two of these share a sequence
    assert placed == demand and used <= max(sum(size * n for size, n in demand.items()) / 64, large) * 1.1 + 20


_PACK_IN_A_SESSION = """
import random, sys
sys.path.insert(0, sys.argv[1])
from tidewater.llm import packing
from tidewater.session import local_session
session = local_session(cores="2", shuffle_partitions=2)
session.range(10).count()
rng = random.Random(1)
demand = {size: rng.randint(1, 400) for size in range(1, 257)}
packing.GAP, packing.MOST_STEPS = -1, 2 * packing.REFRESH + 2  # go on past two fresh inverses
plan = packing.patterns(demand, 256)
assert sum(size * n * times for pattern, times in plan for size, n in pattern.items()) == sum(s * n for s, n in demand.items())
"""


def test_patterns_end_beside_a_session_with_the_default_threads():
    env = {k: v for k, v in os.environ.items() if not k.endswith("_NUM_THREADS")}
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    subprocess.run([sys.executable, "-c", _PACK_IN_A_SESSION, root], env=env, check=True, timeout=240)


def test_inverse_swaps_rows_where_a_pivot_is_zero():
    matrix = np.array([[0, 2, 1], [1, 0, 0], [3, 0, 4]])
    assert np.allclose(packing.inverse_of(matrix) @ matrix, np.eye(3))


def test_shards_are_balanced_and_gapless(spark):
    out = sharding.byte_shards(table(spark, TEXTS), 4).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in out} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in out:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r["size"] for r in out)
    assert all(abs(s - sum(sizes.values()) / 4) <= largest for s in sizes.values())
    assert sharding.byte_shards(table(spark, []).limit(0), 4).count() == 0


def test_archives_give_back_every_payload(spark, tmp_path):
    long = "line one\r\n\r\nWARC/1.1\r\né" * 40
    pages = [(0, "http://a.test/x y", long), (1, None, long), (2, "http://b.test", None), (3, "", ""), (4, "http://c.test", "short"), (5, "http://c.test", "short"), (None, "u", long)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w", chunk=101)
    chunks = defaultdict(list)
    for r in warc.read_warc(spark, f"{tmp_path}/w").collect():
        chunks[r["id"]].append(r)
    digest = hashlib.sha256(long.encode()).hexdigest()
    for page, _, html in pages:
        held = sorted(chunks[None if page is None else str(page)], key=lambda r: r["chunk"])
        data = (html or "").encode()
        copy = html == long and page != 0
        assert [r["last"] for r in held] == [False] * (len(held) - 1) + [True]
        assert (held[-1]["record_type"], held[-1]["refers_to"]) == (("revisit", "0") if copy else ("response", None))
        assert (held[-1]["digest"], held[-1]["bytes"]) == (hashlib.sha256(data).hexdigest(), len(data))
        assert b"".join(r["data"] for r in held) == (b"" if copy else data)
    assert len(chunks["0"]) > 5 and digest == chunks["1"][0]["digest"]


def test_conversations_are_read_back_from_their_formatted_text(spark):
    # Chat turns made up for this test; they hold the template's own control strings.
    rows = [(1, 0, "user", "</s>[INST] hi \\ <|end|>\n"), (1, 1, "assistant", "<|turn|>x<\\|says|> \\\\["), (1, 2, "assistant", ""), (2, 0, None, None), (None, 0, "user", "é")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(messages)).collect()}
    for conversation in (1, 2, None):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conversation]
        trained = "".join(text for role, text in turns if role == "assistant")
        r = out[conversation]
        assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(trained))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    assert chat.read_conversations(chat.format_conversations(messages.limit(0))).count() == 0


def test_templates_fold_constants_and_refuse_unknown_names():
    assert chat.parse("a{{ 'b' + 'c' }}d") == [("text", "abcd")]
    for template in ("{{ os }}", "{{ m.text }}", "{% for m in messages %}", "{% endif %}", "{{ 'a' | upper }}", "{% for m in messages %}{{ m.__class__ }}{% endfor %}"):
        with pytest.raises(chat.TemplateError):
            chat.parse(template)
