"""Text operators on small made-up documents, against plain brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgercast.llm import byte_bpe, decontaminate, jaccard_join, line_dedup, line_quality, secret_scan, sharding
from ledgercast.llm.documents import tokenizer_file
from ledgercast.llm.main_text import main_text
from ledgercast.llm.token_counts import TokenCounter, WordTokens

DRAW = random.Random(3)
WORDS = ["alpha", "beta", "Gamma", "delta's", "épée", "12", "42nd", "naïve", "zeta-eta", "--", "über", "ok."]


def prose(n: int) -> str:
    return "".join(DRAW.choice(WORDS) + DRAW.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))


#: Nulls, empty and blank texts, equal and nearly equal texts, a long text and one without white space.
BASE = " ".join(f"word{k}" for k in range(120))
TEXTS = [None, "", " \n ", "one", BASE, BASE, BASE.replace("word60 ", "other "), prose(3_000), "x" * 5_000, prose(80), None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, 1) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_shards_are_even_and_slots_have_no_gaps(spark, docs, nothing):
    many = spark.range(2_000).selectExpr("id AS doc_id", "repeat('ab ', CAST(id % 40 AS int)) AS text")
    got = sharding.shard_rows(many, "doc_id", "text", 4).toPandas()
    sizes = (got["text"].str.len() + 1).groupby(got["shard"]).sum()
    assert len(got) == 2_000 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard_rows(docs, "doc_id", "text").count() == len(TEXTS)
    assert sharding.shard_rows(nothing, "doc_id", "text").count() == 0


def test_chunked_token_counts_equal_whole_encodings():
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    texts = [t or "" for t in TEXTS] + ["a <|endoftext|> b", "日本語" * 400]
    counter = TokenCounter(tokenizer, chunk=300, overlap=20)
    assert counter.counts(texts) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


class RecordingTokenizer:
    """A tokenizer that notes what it encodes."""

    def __init__(self, tokenizer):
        self.model, self.encoded, self._encode = tokenizer.model, [], tokenizer.encode

    def encode(self, text, **options):
        self.encoded.append(text)
        return self._encode(text, **options)


def test_words_count_as_their_whole_encodings():
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    # made-up words: every way in which letters, signs and digits can meet
    signs = [*map(chr, range(33, 127)), *"éßİΣªŉ½²日\u0301\u0338\t\xa0", "'s", "'LL", "<|endoftext|>", "..."]
    words = ["", *(a + b for a in signs for b in signs), *("".join(DRAW.choices(signs, k=DRAW.randint(3, 12))) for _ in range(20_000))]
    known = WordTokens(tokenizer)
    assert [known[word] for word in words] == [len(x) for x in tokenizer.encode_batch(words, add_special_tokens=False)]


def test_common_words_need_no_whole_encoding():
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    text, recording = "The cat, the CAT! An épée, an épée.", RecordingTokenizer(tokenizer)
    assert TokenCounter(recording).counts([text] * 2) == [len(tokenizer.encode(text, add_special_tokens=False))] * 2
    assert sorted(recording.encoded) == ["!", ",", ".", "épée"]


def test_tree_encoding_equals_whole_encoding_and_decodes():
    encoding = byte_bpe.load_encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for text in [t or "" for t in TEXTS] + ["日本語" * 400, "a  \n\n b\t" * 300, "it's we'll " * 99]:
        ids = byte_bpe.encode_text(encoding, text, leaf=50)
        assert ids == encoding.encode_ordinary(text)
        assert byte_bpe.decode_ids(encoding, np.array(ids, dtype="<u4"), leaf=7) == text.encode()


def test_benchmark_passages_map_to_the_original(spark, docs):
    benchmark = spark.createDataFrame(
        [(1, "WORD5, word6: word7; word8 word9 word10 word11 word12 word13 word14 word15"), (2, "one"), (3, None), (4, "!")],
        "item_id long, text string",
    )
    got = {r["doc_id"]: r["hits"] for r in decontaminate.scan_for_passages(docs, benchmark).collect()}
    assert got[4]["n_hit"] == 11 and got[4]["items"] == ["1"] and got[3]["items"] == ["2"]
    begin, end = got[4]["spans"][0]
    assert BASE[begin:end].split() == [f"word{k}" for k in range(5, 16)]
    assert got[0]["n_words"] == got[1]["n_hit"] == 0
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {0, 1, 2, 7, 8, 9, 10}


def test_a_benchmark_of_many_parts_gives_the_same_hits(docs):
    items = (("1", BASE), ("2", "one"), ("3", BASE[300:600]), ("4", "alpha"))
    assert len(list(decontaminate.benchmark_windows(items, 500))) > 10
    whole, parts = (
        docs.where("text IS NOT NULL").select("doc_id", decontaminate.passage_hits(docs["text"], items, size).alias("hits"))
        for size in (decontaminate.MAX_WINDOW_BYTES, 500)
    )
    assert sorted(whole.collect()) == sorted(parts.collect())
    assert {r["doc_id"]: r["hits"]["n_hit"] for r in parts.collect()}[4] == 120


def test_a_large_benchmark_is_scanned(spark, docs):
    # made-up: one item of 9 MB, which is mostly a single word
    benchmark = spark.createDataFrame([(1, BASE), (2, "x" * 9_000_000)], "item_id long, text string")
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {0, 1, 2, 3, 7, 8, 9, 10}


def test_similar_documents_form_groups(docs, nothing):
    got = {r["doc_id"]: r for r in jaccard_join.similar_documents(docs).collect()}
    assert [got[k]["component_id"] for k in range(len(TEXTS))] == [0, 1, 2, 3, 4, 4, 4, 7, 8, 9, 10]
    assert [got[k]["n_shingles"] for k in range(5)] == [0, 0, 0, 1, 116]
    assert {r["doc_id"] for r in jaccard_join.keep_one_of_each(docs).collect()} == set(range(len(TEXTS))) - {5, 6}
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_long_words_give_the_same_shingles_in_texts_of_any_size():
    words = ["長い" * 200 + str(k) for k in range(40)]
    short, long = " ".join(words), (" " * 100).join(words)
    assert len(short.encode()) < 50_000 < len(long.encode())
    assert np.array_equal(jaccard_join.shingles(short), jaccard_join.shingles(long))


def test_repeated_lines_stay_in_their_first_document(spark, nothing):
    texts = [(5, "A shared line here\nown"), (2, " a SHARED line here \t\nshort\nown line of two"), (9, None), (7, "short\nA shared line here")]
    table = spark.createDataFrame([*texts, (None, "a shared line here")], "doc_id long, text string")
    got = {r["doc_id"]: r["lines"] for r in line_dedup.drop_repeated_lines(table).collect()}
    assert {k: tuple(v) for k, v in got.items()} == {
        5: ("own", 2, 1), 2: (texts[1][1], 3, 0), 9: ("", 1, 0), 7: ("short", 2, 1), None: ("a shared line here", 1, 0),
    }
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_perfect_hash_gives_every_key_its_own_index():
    keys = np.random.default_rng(1).integers(0, 2**64, 5_000, dtype=np.uint64)
    perfect = line_dedup.PerfectHash.from_bytes(line_dedup.PerfectHash.build(keys).to_bytes())
    assert sorted(perfect.index(keys)) == list(range(5_000))


def test_quality_field_learns_and_matches_enumeration():
    good = [prose(40) for _ in range(60)]
    bad = ["\n".join("### $$$ !!!" for _ in range(DRAW.randint(1, 6))) for _ in range(60)]
    field = line_quality.fit_line_field(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    assert field.score(good[40:]).min() > 0.5 > field.score(bad[40:]).max()
    assert 0 <= field.score([""])[0] <= 1 and line_quality.fit_line_field([], []).score(["a"])[0] == 0.5
    chain = line_quality.chain_features("one line\n###\nand more")[0]
    total, expected = 0.0, np.zeros(3)
    for labels in np.ndindex(2, 2, 2):
        score = sum((chain @ field.weights)[k] for k in range(3) if labels[k])
        weight = np.exp(score + field.pairs[labels[0], labels[1]] + field.pairs[labels[1], labels[2]])
        total, expected = total + weight, expected + weight * np.array(labels)
    assert np.allclose(field.marginals([chain])[0][0], expected / total, atol=1e-6)


def test_quality_is_learnt_from_long_documents(spark):
    rows = [(k, "\n".join((prose(8).replace("\n", " ") if k % 2 else "### $$$ !!!") for _ in range(81))) for k in range(60)]
    docs = spark.createDataFrame([*rows, (60, "$ " * 90_000), (61, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(61)], "doc_id long, quality int")
    field = line_quality.train_on(docs, labels)
    good, bad = field.score([t for k, t in rows if k % 2]), field.score([t for k, t in rows if not k % 2])
    assert good.min() > 0.9 and bad.max() < 0.1
    assert {r["doc_id"] for r in line_quality.keep_good_documents(docs, labels).collect()} >= {k for k, _ in rows if k % 2}


def test_secret_scans_reuse_the_ledger(spark, tmp_path):
    # made-up credentials
    texts = ["é token = 'abcdefghijkl' x", "AKIA" + "Z" * 14 + " " + "0f" * 8, "password: short", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, texts[0]])], "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    first = {r["doc_id"]: r["findings"] for r in secret_scan.scan_versions(rows, "doc_id", "text", ledger).collect()}
    assert [(f["kind"], f["start"], f["end"]) for f in first[0]] == [("assign", 2, 23)] and first[4] == first[0]
    assert [(f["kind"], f["start"], f["end"]) for f in first[1]] == [("access", 0, 18), ("hex", 19, 35)]
    assert first[2] == first[3] == []
    secret_scan.scan_versions(rows, "doc_id", "text", ledger).collect()
    assert spark.read.parquet(ledger).count() == 4


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies on this site and you can say no to all of them if you want to</div>
    <article><h1>Short &amp; sweet</h1><p>This is the text of the article,<br> and it has <b>many</b> of the words that
    we know.<p>Unclosed <aside>See also</aside><ul><li>item</li></ul><div id=comments><p>I like it</div></article>
    <footer>&copy; all</footer></body"""
    assert main_text(page).split("\n") == [
        "Short & sweet", "This is the text of the article, and it has many of the words that we know.", "Unclosed", "item",
    ]
    assert main_text("") == main_text("<nav>menu</nav>") == ""
    plain = "<body><div><a href=1>one</a> <a href=2>two</a></div><p>It is the story of a man and of the sea that he knew well.</p>"
    assert main_text(plain).startswith("It is the story")


@pytest.mark.parametrize("around", [
    'div style="overflow:hidden"', 'div class="overflow-hidden has-sidebar"', "div data-state='hidden'", 'section id="menu-costs"',
    'section id="cookies"', 'div class="section" id="comments"', 'div aria-hidden="false"',
])
def test_main_text_keeps_articles_in_tags_that_only_sound_like_boilerplate(around):
    text = "It is the story of a man and of the sea that he knew well."
    page = f'<body><{around}><h2 id="related-work">Related work</h2><p>{text}</p></{around.split()[0]}></body>'
    assert main_text(page) == f"Related work\n{text}"


@pytest.mark.parametrize("around", [
    "div hidden", 'div aria-hidden="true"', 'div style="color:red; display: none"', 'div class="box related-posts"',
    'div role="navigation"', 'div id="site-footer"', 'section class="comments-area" id="comments"', "div class=advertisement",
])
def test_main_text_leaves_out_hidden_and_named_boilerplate(around):
    page = f"<body><{around}><p>It is the story of a man and of the sea that he knew well.</p></{around.split()[0]}></body>"
    assert main_text(page) == ""


@pytest.mark.parametrize("text", [
    "这是关于一个人和大海的故事，他在那里住了很久，也不想离开。", "Это история о человеке и о море, которое он знал и любил с самого детства.",
    "Questa è la storia di un uomo e del mare che non ha mai lasciato per tutta la vita.", "It is a short page.",
    "Tämä on kertomus miehestä ja merestä, jonka hän tunsi hyvin jo lapsuudestaan asti.",
])
def test_main_text_of_any_language_and_length(text):
    assert main_text(f"<body><ul><li><a href=1>more stories</a></ul><div>{text}</div></body>") == text


def test_main_text_tells_frames_and_teasers_from_the_article():
    text = "It is the story of a man and of the sea that he knew well, and of the days that he spent on it."
    login = "<form><label>Name</label> <input><label>It is the name that you gave to us when you came to the site for the first time</label></form>"
    assert main_text(f"<body><form action=page.aspx><div id=menu>Menu</div><div><p>{text}</p></div></form></body>") == text
    assert main_text(f"<body>{login}<p>{text}</p><p>{text}</p></body>") == f"{text}\n{text}"
    assert main_text("<body><form><label>Name</label><input><button>Go</button></form></body>") == ""
    assert main_text(f"<body><div>{text}</div><article><a href=2>Another story</a></article></body>") == text


def test_main_text_goes_on_after_drawings_and_keeps_formulas():
    page = """<body><p>It is known to all of us <svg aria-hidden="true" aria-label="a > b"/>that the area is
    <math display="block"><mi>A</mi><mo>=</mo><mspace width="1em"/><mi>b</mi></math> and that it is not <math hidden/>more.
    <p>This is <svg-icon name="x"></svg-icon>the end of it, <svg><text>drawn</text></svg>and there is no more of the text to come.</body>"""
    assert main_text(page).split("\n") == [
        "It is known to all of us that the area is A=b and that it is not more.",
        "This is the end of it, and there is no more of the text to come.",
    ]
