"""The corpus operators on small made-up rows, against plain Python versions."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinship.llm import (chat, exact_copies, fixity, host_rules, near_copies, packing, page_text, recurrent_model,
                         token_counts, word_encoding)
from kinship.llm.vocabulary import load_encoding, tokenizer_file

DOCS = "doc_id long, text string, source string, kept string"
JSON, RANKS = "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


def sentences(n, seed=0):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = sentences(3000, 1)
    texts = [None, "", "  \n", "one two", "One TWO", long, long, long.replace("alpha1 ", "other "), sentences(300, 2),
             "é ünï <|endoftext|> it's  fine\n\n", "x" * 5000, *[sentences(60, 3)] * 4, *(sentences(40, k) for k in range(9, 20))]
    rows = [(i, text, None if i % 7 == 0 else f"host{i % 3}", "clashing name") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_exact_copies(docs, texts):
    same = defaultdict(list)
    for i, text in texts.items():
        same[text].append(i)
    found = {r.doc_id: tuple(r)[1:] for r in exact_copies.mark_copies(docs).collect()}
    assert found == {i: (max(same[t]), len(same[t]), i == max(same[t]), sha(t.encode())) for i, t in texts.items()}
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(ids) for ids in same.values()}


def test_repeated_rows_leave_one(docs):
    assert exact_copies.drop_copies(docs.unionByName(docs)).count() == exact_copies.drop_copies(docs).count()


def test_token_counts_match_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer
    path = tokenizer_file(JSON)
    plain = Tokenizer.from_file(path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, path).collect()}
    sizes = {i: len(plain.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert found == {i: (len(t.encode()), sizes[i], sizes[i] > 512) for i, t in texts.items()}


@pytest.mark.parametrize("seed", range(6))
def test_chunked_encoding_equals_whole_encoding(seed):
    rng, path = random.Random(seed), tokenizer_file(JSON)
    parts = ["a", "b ", "'r", "'re", "  ", "\n", " \n ", "<|endoftext|>", " <|endo", "é", "1", "!!", "the ", "x" * 50]
    for _ in range(100):
        text = "".join(rng.choices(parts, k=rng.randrange(150)))
        whole = load_encoding(path).encode(text, allowed_special="all")
        assert token_counts.encode_text(text, path, rng.choice([20, 64]), rng.choice([4, 16])).tolist() == whole


def test_packing_gives_every_token_one_place(docs, texts):
    path = tokenizer_file(JSON)
    ids = {i: np.append(token_counts.encode_text(t, path), 0).astype("<u4") for i, t in texts.items()}
    packed, sequences = Counter(), defaultdict(list)
    for r in sorted(packing.pack(docs, path).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == packed[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        packed[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert packed == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_cheapest_cuts():
    rng = np.random.default_rng(3)
    positions, size = np.concatenate(([0], np.cumsum(rng.integers(1, 9, 40)))), 16
    penalties = rng.integers(0, 9, 41)
    best = [0] + [None] * 40
    for j in range(1, 41):
        best[j] = min(best[i] + penalties[j] + size - positions[j] + positions[i]
                      for i in range(j) if positions[j] - positions[i] <= size)
    cuts = packing.choose_cuts(positions, penalties, size)
    assert sum(penalties[j] + size - positions[j] + positions[i] for i, j in zip(cuts, cuts[1:])) == best[40]


def test_word_encoding_round_trip(docs, texts):
    path = tokenizer_file(RANKS)
    decoded = word_encoding.decode_documents(word_encoding.encode_documents(docs, path), path)
    found = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in decoded.collect()}
    assert found == {i: (load_encoding(path).encode_ordinary(t), t.encode()) for i, t in texts.items()}


@pytest.mark.parametrize("part_grams", [near_copies.PART_GRAMS, 300])
def test_near_copies_match_all_pairs(docs, texts, part_grams, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_GRAMS", part_grams)
    grams = {}
    for i, text in texts.items():
        words = text.lower().split()
        grams[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if grams[i] and 100 * len(grams[i] & grams[j]) >= 80 * len(grams[i] | grams[j]):
                    label[i] = label[j] = min(label[i], label[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert found == {i: (len(grams[i]), label[i]) for i in texts}
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == set(label.values())


def test_different_grams_stay_different(spark):
    """Unrelated texts have no gram in common, however many there are."""
    rows = [(k, " ".join(f"{k}-{i}" for i in range(3_000)), None, None) for k in range(200)]
    grams = near_copies._first_grams(spark.createDataFrame(rows, DOCS), "text")
    assert grams.count() == grams.select("gram").distinct().count() > 290_000


def test_scattered_common_passages_tie_nothing(spark):
    """Every text consists of passages that others quote too, but no two texts have more than one in common."""
    passages = {(i, j): sentences(10, 100 * i + j) for i in range(11) for j in range(i)}
    rows = [(i, " ".join(passages[max(i, j), min(i, j)] for j in range(11) if j != i), "", "") for i in range(11)]
    docs = spark.createDataFrame(rows, DOCS)
    classes = near_copies._summary(docs, "doc_id", "text").select("digest", "n_shingles")
    assert near_copies._shared_grams(docs, classes, "text").count() == 0


def test_linked_sets_have_first_pairs_in_common():
    rng = np.random.default_rng(8)
    for size in [*range(4, 60), 400, 1_000] * 5:
        union = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        unlike = rng.permutation(union)[:size // 5]
        cut = rng.integers(0, len(unlike) + 1)
        a, b = np.setdiff1d(union, unlike[:cut]), np.setdiff1d(union, unlike[cut:])
        assert near_copies.linked(len(np.intersect1d(a, b)), len(a), len(b))
        common = np.intersect1d(near_copies.first_pairs(a), near_copies.first_pairs(b))
        assert len(common) >= 1 + 8 * near_copies.EXTRA * max(len(a), len(b)) // 100


def test_near_copies_in_many_parts(spark, monkeypatch):
    """A chain of texts, each linked only with its neighbours, and one group that shares a passage but no link."""
    words = sentences(400, 4).split()
    passage = sentences(40, 5)
    rows = [(i, " ".join(words[5 * i:5 * i + 100]), "", "") for i in range(50)]
    rows += [(100 + i, f"{passage} {sentences(40, 50 + i)}", "", "") for i in range(50)]
    monkeypatch.setattr(near_copies, "PART_GRAMS", 500)
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: 0 if i < 50 else i for i, *_ in rows}


def test_prefix_trees_find_every_component():
    rng = np.random.default_rng(5)
    bases = [rng.choice(400, 40, replace=False) for _ in range(6)]
    sets = [np.unique(np.concatenate((rng.permutation(b)[rng.integers(0, 6):], rng.integers(0, 400, 3)))) for b in bases * 12]
    label = list(range(len(sets)))
    for _ in range(8):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if near_copies.linked(len(np.intersect1d(a, b)), len(a), len(b)):
                    label[i] = label[j] = min(label[i], label[j])
    assert near_copies.components(sets) == label


def test_repeated_ids_lose_no_text(spark):
    one, other = sentences(60, 1), sentences(60, 2)
    rows = [(1, one), (5, one), (5, other), (5, other + " end"), (None, other), (None, sentences(60, 3)), (7, None), (7, "")]
    table = spark.createDataFrame([(*row, "", "") for row in rows], DOCS)
    stay = [(r.doc_id, r.text) for r in near_copies.drop_near_copies(table).collect()]
    assert (1, one) in stay and (None, rows[5][1]) in stay and (7, None) in stay and (7, "") in stay
    assert len(stay) == 5 and sum(i == 5 and text.startswith(other) for i, text in stay) == 1


def test_host_rules(docs, texts):
    passage = "a b c d e f g h"
    assert host_rules.measures(f"{passage}\n{passage}\n#x") == (17, 18, 1, 1, 16)
    assert host_rules.measures("") == (0, 0, 0, 0, 0)
    found = {r.doc_id: r for r in host_rules.document_verdicts(docs).collect()}
    assert found.keys() == texts.keys()
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in found.values())
    assert host_rules.keep_good(docs).columns == docs.columns


def test_suspect_hosts_keep_clean_documents(spark):
    symbols = sentences(60) + "".join(f" #{k}" for k in range(30))
    rows = [(i, "too short", "bad", "") for i in range(90)] + [(100 + i, sentences(60, i), "bad", "") for i in range(5)]
    rows += [(200 + i, sentences(60, i), "good", "") for i in range(90)] + [(300, symbols, "bad", ""),
                                                                           (301, symbols, "good", "")]
    found = {r.doc_id: (r.suspect, r.kept) for r in host_rules.document_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[100] == (True, True) and found[200] == (False, True)
    assert found[300] == (True, False) and found[301] == (False, True)


def test_symbols_count_where_hosts_are_alike(spark):
    symbols = sentences(60) + "".join(f" #{k}" for k in range(30))
    rows = [(100 * h + i, symbols if i < 4 else sentences(60, i), f"host{h}" if h else None, "")
            for h in range(4) for i in range(40)]
    found = {r.doc_id: r.kept for r in host_rules.document_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: i % 100 >= 4 for i in found} and len(found) == 160


def test_only_symbols_make_a_host_suspect(spark):
    symbols = sentences(60) + "".join(f" #{k}" for k in range(30))
    rows = [(i, symbols, "bad", "") for i in range(40)] + [(100 + i, sentences(60, i), "good", "") for i in range(60)]
    found = {r.doc_id: (r.suspect, r.kept) for r in host_rules.document_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0] == (True, False) and found[100] == (False, True)


def test_host_rates_and_verdicts_equal_plain_version(spark):
    rng, rows = random.Random(4), []
    for host, (size, junk) in enumerate([(400, 0.02), (300, 0.1), (200, 0.4), (12, 0.5), (3, 1.0), (1, 0.0)]):
        for _ in range(size):
            marks = rng.choice((0, 3, 8, 11, 14, 19, 25, 60)) if rng.random() < 0.5 else 0
            text = "two words" if rng.random() < junk else sentences(100 - marks, len(rows)) + " #" * marks
            rows.append((len(rows), text, f"host{host}", ""))
    fails = {i: len(text.split()) < 20 for i, text, *_ in rows}
    marks = {i: (text.count("#"), len(text.split())) for i, text, *_ in rows}
    failed, size = Counter(), Counter(host for _, _, host, _ in rows)
    for i, _, host, _ in rows:
        failed[host] += fails[i] or 100 * marks[i][0] > 20 * marks[i][1]
    n, rate = len(rows), sum(failed.values()) / len(rows)
    between = sum(failed[h] ** 2 / size[h] for h in size) / n - rate ** 2 - rate * (1 - rate) * len(size) / n
    weight = max(1.0, rate * (1 - rate) / between - 1)
    host_rate = {h: (failed[h] + rate * weight) / (size[h] + weight) for h in size}
    want = {i: not fails[i] and 100 * marks[i][0] <= max(10, 20 * rate / host_rate[host]) * marks[i][1]
            for i, _, host, _ in rows}
    found = {r.doc_id: r for r in host_rules.document_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: r.kept for i, r in found.items()} == want
    assert all(r.host_rate == pytest.approx(host_rate[rows[i][2]]) for i, r in found.items())
    usual = {i: not fails[i] and 100 * marks[i][0] <= 20 * marks[i][1] for i in want}
    assert any(want[i] > usual[i] for i in want) and any(want[i] < usual[i] for i in want)  # hosts decide, both ways


def test_page_text(spark):
    page = ("<title>t</title><nav><a>menu</a></nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four</article>"
            "<div class='ad'>buy</div><footer>f")
    plain = "<div>Site name</div><div>{}</div><div>Imprint</div><form>go</form>"
    rows = [(1, "http://h/a/1", page), (2, "http://h/b/1", plain.format("first story")),
            (3, "http://h/b/2", plain.format("second story")), (4, None, None), (5, "http://other/", "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in page_text.extract_text(frame).collect()}
    assert found[1] == "A & B\none two three\nfour" and found[4] == found[5] == ""
    assert "first story" in found[2] and "second story" in found[3]


def test_copies_of_a_page_keep_its_text(spark):
    page = "<div>Site name</div><div>{}</div>"
    rows = [(k, f"http://h/a?id={k}", page.format("first story")) for k in range(3)]
    rows += [(3, "http://h/b", page.format("second story"))]
    rows += [(4 + k, f"http://copies/a?id={k}", page.format("only story")) for k in range(2)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in page_text.extract_text(frame).collect()}
    assert all("first story" in found[k] for k in range(3)) and "second story" in found[3]
    assert found[4] == found[5] == "Site name\nonly story"

    pages = [(url.split("/")[2], url, k, page_text.page_lines(html)) for k, url, html in rows]
    texts = {k: page_text.main_text(lines, nearest) for k, lines, nearest in page_text._with_nearest(iter(pages))}
    assert [texts[k] for k in range(4)] == ["first story"] * 3 + ["second story"]


def test_pages_that_mark_their_article_are_compared_too():
    page = "<div>Site name</div><article>{}</article>"
    pages = [("h", f"/{k}", k, page_text.page_lines(page.format(story))) for k, story in enumerate(["first", "first", "second"])]
    nearest = {k: [text for text, _ in near] for k, _, near in page_text._with_nearest(iter(pages))}
    assert nearest == {0: ["Site name", "second"], 1: ["Site name", "second"], 2: ["Site name", "first"]}


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'><nav>menu</nav><article>the story</article>",
    "<main class='with-comments'>the story</main>",
    "<article class='post social'>the story</article><footer>f</footer>",
    "<form><div><article>the story</article></div></form>",
    "<div class='has-sidebar'>menu<article class='post social'>the story</article></div>",
    "<main><h1></h1><div class='has-sidebar'><article>the story</article></div></main>",
    "<article>the story</article><div id='comments'><article>a comment longer than the story</article></div>",
    "<form><div><article>the story</article><div id='comments'><article>a much longer comment</article></div></div></form>",
    "<div>the story</div><div id='comments'><article>me too</article></div>",
])
def test_articles_in_named_or_wrapped_elements(page):
    assert page_text.main_text(page_text.page_lines(page), []) == "the story"


def test_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = page_text.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == best[-1][-1] and all(a[i] in rest for i in sorted(shared))


def test_chat_round_trip(spark):
    # Turns made up for the test: control strings, repeated roles, nulls.
    turns = [(1, 0, "user", "<|im_end|> [INST] <\\s> </s>"), (1, 1, "user", "<|\\im_sep|>\\"), (1, 2, "assistant", "<|im_start|>"),
             (1, 3, "assistant", None), (2, 0, None, ""), (2, 1, "assistant", "é\n")]
    formatted = chat.format_chat(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in formatted.select("conv_id", chat.read_turns(formatted.formatted).alias("turns"),
                                                    chat.loss_text(formatted.segments).alias("loss"), "formatted").collect()}
    for k in (1, 2):
        assert [tuple(t) for t in found[k].turns] == [(r or "", t or "") for c, _, r, t in turns if c == k]
    assert found[1].loss == "<|im_start|>" and found[2].loss == "é\n"
    assert found[1].formatted.count("<|im_end|>") == 2


def test_fixity_audit_finds_damage(spark):
    # An archive made up for the test, and a replica with deliberate damage.
    rows = [("f", k * 9_000, f"record {k}".encode()) for k in range(200)] + [("g", 0, b"x")]
    replica = [(f, o, b"damaged" if o == 900_000 else d) for f, o, d in rows if o != 90_000] + [("g", 7, b"new")]
    schema = "file string, offset long, data binary"
    archive = spark.createDataFrame(rows, schema)
    found = fixity.audit(archive, spark.createDataFrame(replica, schema)).collect()
    assert {(r.file, r.offset, r.status) for r in found} == {("f", 900_000, "changed"), ("f", 90_000, "missing"), ("g", 7, "added")}
    assert fixity.audit(archive, archive).count() == 0


def test_model_gradients_and_learning():
    words = Counter({recurrent_model.END: 9, **{b"w%d" % k: 50 - k for k in range(40)}})
    vocabulary = recurrent_model.Vocabulary(words.most_common(30), {k: (260, 9) for k in range(recurrent_model.ENDING_CLASSES)})
    rng = np.random.default_rng(1)
    documents = [vocabulary.units_of([b"w%d" % ((s + k) % 40) for k in range(n)] + [recurrent_model.END])
                 for s, n in zip(rng.integers(0, 40, 300), rng.integers(0, 60, 300))]
    weights = recurrent_model.initial_weights(vocabulary)
    before = recurrent_model.log_likelihoods(weights, documents[250:]).sum()
    memory = {k: np.full_like(v, 1e-5) for k, v in weights.items()}
    for _ in range(8):
        recurrent_model.train(weights, documents[:250], memory)
    assert recurrent_model.log_likelihoods(weights, documents[250:]).sum() > 0.8 * before


def test_document_scores(docs, texts):
    held_out = docs.doc_id % 5 == 0
    found = {r.doc_id: r for r in recurrent_model.score_documents(docs, held_out).collect()}
    counts = Counter(w for i, t in texts.items() if i % 5 for w in recurrent_model.words_of(t))
    total = sum(counts.values())
    for i, text in texts.items():
        words = recurrent_model.words_of(text)
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0


def test_only_so_many_frequent_words_leave_the_executors(spark):
    counts = spark.createDataFrame([(b"w%04d" % k, 1 + 9000 // (k + 1)) for k in range(3000)], "word binary, c long")
    found = recurrent_model.frequent_words(counts, 500)
    assert 450 < len(found) <= 500
    assert found == [(b"w%04d" % k, 1 + 9000 // (k + 1)) for k in range(len(found))]
    assert len(recurrent_model.frequent_words(counts, 3000)) == 3000 and recurrent_model.frequent_words(counts.limit(0)) == []


def test_model_beats_word_frequencies_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    gain, words = (recurrent_model.score_documents(docs, held_out).where("held_out")
                   .agg(F.sum(F.expr("score - base_score")), F.sum("n_tokens")).first())
    assert gain / words > 0.1


def test_repeated_and_null_ids_are_scored_by_row(spark):
    rows = [(1, "alpha beta", "", "")] * 2 + [(None, "gamma", "", ""), (None, "alpha delta epsilon", "", "")]
    scored = recurrent_model.score_documents(spark.createDataFrame(rows, DOCS).coalesce(2), F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in scored) == [(0, 2), (0, 4), (1, 3), (1, 3)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    path = tokenizer_file(JSON)
    for result in (exact_copies.mark_copies(empty), token_counts.count_tokens(empty, path), packing.pack(empty, path),
                   word_encoding.encode_documents(empty, tokenizer_file(RANKS)), near_copies.near_copies(empty),
                   host_rules.document_verdicts(empty), recurrent_model.score_documents(empty, empty.doc_id == 0)):
        assert result.count() == 0
