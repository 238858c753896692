"""Every operator against a plain version, on small tables with odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.llm import brute

from marketlens.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, secrets, suffix_dedup, token_records, window_dedup
from marketlens.llm.hashing import hash_words, utf8_bytes

SCHEMA = "doc_id long, text string, lang string, digest string, kept string, block int"


def _rows(seed=3, n=120):
    """Made-up word salad with copies, near copies, shared passages, and empty, null and long texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", ". "]) for _ in range(k))
    passage = text(40)
    rows = [text(rng.randint(1, 90)) for _ in range(n)]
    for i in range(0, n, 7):
        rows[i] = rows[i // 2]
    for i in range(1, n, 9):
        rows[i] = text(5) + passage + text(rng.randint(0, 20))
    for i in range(3, n, 8):
        parts = rows[(i * 5) % n].split(" ")
        parts[rng.randrange(len(parts))] = "Neu"
        rows[i] = " ".join(parts)
    rows[5:12] = [None, "", " \n\t", "x" * 3000, "one", "One", text(6000)]
    ids = rng.sample(range(10 * n), n)
    return list(zip(ids, rows, strict=True))


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns, all null, whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _found(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def test_exact_groups(docs, rows):
    found = exact_dedup.deduplicate(docs)
    kept = F.col("id") == F.col("keep_id")
    assert _found(found, "id", "keep_id", "group_size", kept, F.lower(F.hex("digest"))) == brute.exact(rows)


def test_perfect_hash_has_no_gaps_and_knows_its_members():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 256, (5000, 32), dtype=np.uint8)
    digests[1] = digests[0]
    digests[1, 31] ^= 1
    sizes, used, slot = exact_dedup.perfect_hash(digests)
    assert sorted(slot) == list(range(5000))
    assert (exact_dedup.find_slots(digests, sizes, used) == slot).all()


def test_windows(docs, rows):
    found = window_dedup.remove_repeated_windows(docs)
    assert _found(found, "id", "n_words", "n_removed", F.sha2("kept", 256)) == brute.windows(rows)


def test_only_strings_with_equal_windows_are_sorted(monkeypatch):
    anchor, shared = b"<sixteen bytes!>", b"".join(b"%03d" % i for i in range(20))
    alone = [bytes([97 + i]) * 30 + anchor + bytes([107 + i]) * 30 for i in range(8)]
    strings = [*alone, b"x" * 9 + shared, shared + b"y" * 9, shared]
    pieces = np.zeros(len(strings), suffix_dedup.PIECE)
    pieces["id"], pieces["at"], pieces["size"] = np.arange(len(strings)), 1000 * np.arange(len(strings)), [len(s) for s in strings]
    table = pa.table({"block": [0], "pieces": [pieces.tobytes()], "bytes": [b"".join(strings)], "removed": pa.array([None], pa.binary())})
    sort, sorted_strings = suffix_dedup.sort_suffixes, []
    monkeypatch.setattr(suffix_dedup, "sort_suffixes", lambda columns, lengths: sorted_strings.append(len(lengths)) or sort(columns, lengths))
    runs = np.frombuffer(suffix_dedup._judge_slice(table)["removed"][0].as_py(), suffix_dedup.RUN)
    assert runs.tolist() == [(9000, 11), (10000, 11)]
    assert sum(sorted_strings) <= 3


def test_substrings(docs, rows):
    found = suffix_dedup.remove_repeated_substrings(docs)
    assert _found(found, "id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)) == brute.substrings(rows)


def test_small_blocks_and_slices_agree(docs, rows, monkeypatch):
    """Copies that lie in different blocks are found through the slices."""
    monkeypatch.setattr("marketlens.llm.blocks.BLOCK_BYTES", 2000)
    monkeypatch.setattr(suffix_dedup, "SLICE_TEXT", 5000)
    monkeypatch.setattr(window_dedup, "SLICE_KEYS", 500)
    monkeypatch.setattr(jaccard_join, "SLICE_KEYS", 500)
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 200)
    found = suffix_dedup.remove_repeated_substrings(docs)
    assert _found(found, "id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)) == brute.substrings(rows)
    found = window_dedup.remove_repeated_windows(docs)
    assert _found(found, "id", "n_words", "n_removed", F.sha2("kept", 256)) == brute.windows(rows)
    assert _found(jaccard_join.near_duplicate_groups(docs), "id", "n_shingles", "component_id") == brute.components(rows)


def test_near_duplicate_groups(docs, rows):
    assert _found(jaccard_join.near_duplicate_groups(docs), "id", "n_shingles", "component_id") == brute.components(rows)


def test_links_connect_what_similarity_connects():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**60, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 50, replace=False), rng.integers(0, 2**60, rng.integers(0, 8), dtype=np.uint64)])) for _ in range(70)]
    label = list(range(70))
    for i in range(70):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                label = [label[j] if x == label[i] else x for x in label]
    links = jaccard_join.link_sets(sets)
    mine = list(range(70))
    for a, b in links:
        mine = [mine[b] if x == mine[a] else x for x in mine]
    assert len(links) == 70 - len(set(label))
    assert len(set(zip(label, mine, strict=True))) == len(set(label)) == len(set(mine))


def test_token_digests(docs, rows):
    found = byte_bpe.token_digests(docs, byte_bpe.default_rank_file())
    assert _found(found, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == brute.bpe(rows)


def test_joined_halves_equal_the_whole():
    codec, whole = byte_bpe.load_codec(byte_bpe.default_rank_file()), brute.tiktoken_encoding()
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(["a", "the", "é", " ", "  ", "\n", "\x1f", "\u00a0", "12", "'s", "...", "日本", "🙂"]) for _ in range(rng.randint(0, 80)))
        ids = codec.encode(text, leaf=rng.randint(2, 9))
        assert ids.tolist() == whole.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_records_are_read_back_in_order(spark, docs, rows, tmp_path):
    file = brute.os.path.join(brute.os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = str(tmp_path / "records")
    index = token_records.write_records(docs, folder, file)
    assert _found(token_records.record_positions(index, folder, "<u2"), "doc_id", "start", "n_tokens", "ids_crc32") == brute.records(rows)


def test_broken_record_is_noticed():
    data = bytearray(token_records.frame(b"abc"))
    assert token_records.unframe(bytes(data)) == (b"abc", len(data))
    data[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(data))


def test_benchmark_items(spark, rows):
    items = [(k, t) for k, (_, t) in enumerate(rows) if t and 12 <= len(t.split()) <= 60][:20]
    rng = random.Random(5)
    filler = lambda: " ".join(str(rng.random()) for _ in range(rng.randint(0, 40)))
    texts = [(i, f"{filler()} {t.upper() if i % 3 == 0 and t.isascii() else t} {filler()}") for i, t in items] + [(100 + i, filler()) for i in range(20)] + [(200, None), (201, "")]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items + [(900, None), (901, "")], "item_id long, text string"))
    pairs = {(r["id"], r["item_id"]) for r in found.collect()}
    similar = lambda a, b: len(a & b) / len(a | b) >= 0.6
    sets = {i: brute.shingles(t) for i, t in items}
    assert {(i, i) for i, _ in items} <= pairs
    assert all(similar(sets[a], sets[b]) for a, b in pairs)


def test_document_that_is_an_item_without_a_word():
    item = [f"word{i}" for i in range(40)]
    items = decontaminate.prepare_items([7, 8], [" ".join(item), " ".join(f"other{i}" for i in range(30))])
    texts = [item[:-1], item[1:], item[:2] + item[3:], item[:20], ["new"] * 3]
    found = decontaminate.find_items(pa.array([" ".join(t) for t in texts]), items)
    assert [(row, i, first, n) for row, i, _, first, n in found] == [(0, 7, 0, 39), (1, 7, 0, 39), (2, 7, 0, 39)]
    assert [s for _, _, s, *_ in found] == pytest.approx([35 / 36, 35 / 36, 33 / 38])


def test_item_that_repeats_a_phrase():
    phrase = " ".join(f"again{i}" for i in range(20))
    item = " ".join(f"{phrase} word{k} " + " ".join(f"part{k}x{i}" for i in range(4)) for k in range(4))
    filler = lambda name: " ".join(f"{name}{i}" for i in range(150))
    found = decontaminate.find_items(pa.array([item, f"{filler('before')} {item} {filler('after')}"]), decontaminate.prepare_items([7], [item]))
    assert found == [(0, 7, 1.0, 0, 100), (1, 7, 1.0, 150, 100)]


def test_secrets_in_invented_texts(spark):
    """All credentials here are made up for the test."""
    texts = [
        (1, 'é password = "hunter22" and API_KEY:abc then secret=token: abcdefgh'), (2, "AKIA" + "A1" * 10 + " " + "0123456789abcdef" * 2 + "x"),
        (3, None), (4, ""), (5, "pwd: kX9$vT2!qLm7#zR4w and pwd: password123"), (6, "TOKEN=" + "a" * 5000), (7, "ſecret=abcdefgh toKen=abcdefgh"),
    ]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = secrets.find_secrets(df)
    spans = {r["id"]: list(zip(r["kinds"], r["starts"], r["ends"], strict=True)) for r in found.collect()}
    for i, (n_assign, n_access, n_hex, digest) in brute.secrets(texts).items():
        kinds = [k for k, _, _ in spans[i]]
        assert [kinds.count(k) for k in ("assign", "access", "hex")] == [n_assign, n_access, n_hex]
        assert brute.sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans[i] if k != "guess")) == digest
    assert spans[5] == [("guess", 5, 22)]


def test_credentials_with_any_character():
    """All credentials here are made up for the test."""
    guessed = lambda text: [text[a:b] for a, b, kind in secrets.find_spans(text, secrets.rank_words([])) if kind == "guess"]
    value = "Xk9@vT2!qLm7#zR4w"
    assert guessed(f'password = "{value}" end') == [value]
    assert guessed(f"pwd: {value} end") == [value]
    assert guessed("secret='Q;x,7 <v>\"T2!q@Lm' end") == ['Q;x,7 <v>"T2!q@Lm']
    assert guessed(f"see db://user:{value}@host.example/a@b") == [value]
    assert guessed("see db://user:Xk/9vT2!qLm7zR@host.example") == ["Xk/9vT2!qLm7zR"]
    assert guessed("http://example.com:8080/docs/index.html http://example.com:8080/docs/@someone") == []
    assert guessed('token: "abc", name: "somebody else", secret=token: abc') == []
    assert guessed("token=0f1e2d3c4b5a69788796a5b4, end") == []


def test_words_of_the_corpus_are_no_secrets(spark):
    """The credential is made up for the test."""
    value = "vkqjzxwhtrbn"
    texts = ["Credentials: requirements", f"Credentials: {value}", f"Credentials: {value}", "our requirements are few", "other Requirements", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert secrets.common_words(df)[:2] == ["credentials", "requirements"] and value not in secrets.common_words(df)
    spans = {r["id"]: list(zip(r["kinds"], r["starts"], r["ends"], strict=True)) for r in secrets.find_secrets(df).collect()}
    assert spans == {i: [("guess", 13, 25)] if i in (1, 2) else [] for i in range(7)}


def test_guess_cost_prefers_patterns():
    bits = lambda value: secrets.guess_bits(value, secrets.rank_words([]))
    assert bits("") == 0
    assert bits("aaaaaaaaaaaa") < 12
    assert bits("qwertyuiop") < 15
    assert bits("password2019-01-02") < 25
    assert bits("kX9$vT2!qLm7") > 45


def test_guess_cost_is_the_least_of_all_divisions():
    rng = random.Random(6)
    ranks = secrets.rank_words(["ardent", "sedate", "edit"])
    for _ in range(400):
        value = "".join(rng.choice(["aaa", "ardent", "s", "Sedate", "3dit", "ert", "rty", "2019", "0102", "-01", "ss", "9", "é", "L0ve"]) for _ in range(4))[:13]
        assert secrets.guess_bits(value, ranks) == pytest.approx(brute.guess_bits(value, ranks))


def test_empty_tables(empty, tmp_path):
    assert exact_dedup.deduplicate(empty).count() == 0
    assert window_dedup.remove_repeated_windows(empty).count() == 0
    assert suffix_dedup.remove_repeated_substrings(empty).count() == 0
    assert jaccard_join.near_duplicate_groups(empty).count() == 0
    assert secrets.find_secrets(empty).count() == 0
    file = brute.os.path.join(brute.os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = token_records.write_records(empty, str(tmp_path / "none"), file)
    assert token_records.record_positions(index, str(tmp_path / "none"), "<u2").count() == 0


def test_null_and_repeated_ids(spark):
    line = " ".join(f"word{i}" for i in range(30))
    df = spark.createDataFrame([(None, line), (4, line), (4, line), (7, line + " more"), (None, None)], "doc_id long, text string")
    exact = {(r["id"], r["keep_id"], r["group_size"]) for r in exact_dedup.deduplicate(df).collect()}
    assert exact == {(None, 4, 3), (4, 4, 3), (7, 7, 1), (None, None, 1)}
    removed = sorted((r["id"] or 0, r["n_removed"]) for r in window_dedup.remove_repeated_windows(df).collect())
    assert removed == [(0, 0), (0, 30), (4, 0), (4, 0), (7, 30)]
    removed = sorted((r["id"] or 0, r["n_removed"]) for r in suffix_dedup.remove_repeated_substrings(df).collect())
    assert removed == [(0, 0), (0, len(line)), (4, 0), (4, 0), (7, len(line))]
    groups = sorted((r["id"] or 0, r["component_id"] or 0) for r in jaccard_join.near_duplicate_groups(df).collect())
    assert groups == [(0, 0), (0, 0), (4, 4), (4, 4), (7, 4)]
    assert exact_dedup.drop_exact_duplicates(df).count() == 3
    assert sorted(jaccard_join.drop_near_duplicates(df).collect(), key=str) == sorted([(4, line), (None, line), (None, None)], key=str)


def test_patterned_long_words_are_told_apart():
    """Two words whose letters follow the Thue-Morse sequence and its opposite have equal polynomials modulo 2^64."""
    turn = [bin(i).count("1") % 2 for i in range(4096)]
    for a, b in ("ab", "xq", "Az"):
        for n in (128, 256, 512, 1024, 4096):
            words = ["".join((a, b)[t ^ side] for t in turn[:n]) for side in (0, 1)]
            for lower in (False, True):
                assert len(set(hash_words(*utf8_bytes(pa.array([" ".join(words)])), lower).hashes)) == 2


def test_what_stays_of_earlier_documents_comes_from_the_index(docs, rows, monkeypatch):
    """With an index that holds nothing, no earlier document is known to stay."""
    build = exact_dedup.build_index
    monkeypatch.setattr(exact_dedup, "build_index", lambda digests, shards: build(digests.where("false"), shards))
    kept = _found(exact_dedup.deduplicate(docs), "id", "keep_id")
    middle = min(kept) + (max(kept) - min(kept)) // 2
    assert all(keep is None or keep > middle for keep, in kept.values())
