"""Text operators against brute force, exact round trips and planted cases. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from citygauge.llm import (decontamination, near_duplicates, packing, quality_model, quality_rules, sharding, support,
                           token_counts, toxicity, wavelet_files)
from citygauge.llm.encoding import Encoder, vocabulary
from citygauge.llm.html_text import extract_text, main_text


def prose(seed: int, words: int = 120) -> str:
    """Capitalised sentences of made-up words."""
    rng = random.Random(seed)
    chosen = ["".join(rng.choice(["ba", "lo", "ti", "ren", "su", "mek"]) for _ in range(rng.randint(1, 4)))
              for _ in range(words)]
    return " ".join(w.capitalize() if n % 9 == 0 else w + "." * (n % 9 == 8) for n, w in enumerate(chosen))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(5)), (5, prose(5)), (6, prose(5)), (7, "x " * 30_000),
       (8, "Ünïcode ½ 中文 🙂 <|endoftext|>")]


@pytest.mark.parametrize("spell_special", [False, True])
def test_encoder_equals_the_library(spell_special):
    encoder, library = Encoder(vocabulary(), spell_special=spell_special), Tokenizer.from_file(vocabulary())
    if spell_special:
        library.encode_special_tokens = True
    rng = random.Random(3)
    parts = ["a", "Bc", "$#", "'", "_", " ", " ", "\n", "\t", ".", ",", "'s", "9", "é", "½", "中", "🙂", "\x85", " ", "\x1c", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(documents):
    docs = documents(*ODD, *[(100 + n, prose(n, n * 7)) for n in range(60)])
    pieces = packing.token_pieces(docs, vocabulary(), end_id=2, tokens=256)
    rows = packing.pack(pieces, packing.Sequence(256)).collect()
    assert len(rows) == pieces.count()
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(filled) <= sum(r.length for r in rows) / 256 * 1.05 + 1
    whole = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == 7), key=lambda r: r.piece))
    assert whole == Encoder(vocabulary()).ids("x " * 30_000) + (2).to_bytes(4, "little")
    assert packing.pack(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_all_capacities_hold(rule):
    rng = random.Random(1)
    counts = {length: rng.randint(1, 40) for length in range(1, 65)}
    limits = packing.Sequence(64, 3, 2500 + 64 * 64 // 2, rule=rule)
    held = defaultdict(list)
    for length, first, last, sequence, each, _ in packing.plan_sequences(counts, limits):
        for rank in range(first, last + 1):
            held[sequence + (rank - first) // each].append(length)
    assert sum(map(len, held.values())) == sum(counts.values())
    assert all(sum(s) <= 64 and len(s) <= 3 and sum(x * x for x in s) <= limits.attention for s in held.values())


def test_near_duplicates_match_all_pairs(spark, documents):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = list({p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for p in base for _ in range(12)})
    signed = [p - (p >> 63 << 64) for p in prints]
    found = near_duplicates.links(spark.createDataFrame(list(zip(signed, range(len(prints)), strict=True)),
                                                        "fingerprint long, node long"), 2)
    labels = {r.node: r.component for r in near_duplicates.connected_components(found).collect()}
    expected, before = list(range(len(prints))), None
    while expected != before:
        before = expected
        expected = [min(before[b] for b, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [labels.get(n, n) for n in range(len(prints))] == expected
    groups = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(documents(*ODD)).collect()}
    assert groups == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 5), (7, 7), (8, 8)}
    assert sorted(r.doc_id for r in near_duplicates.one_of_each(documents(*ODD)).collect()) == [1, 4, 5, 7, 8]


def test_token_files_round_trip(documents, scratch):
    files = wavelet_files.write_token_files(documents(*ODD), f"{scratch}/w", vocabulary(), shard_tokens=500)
    rows = sorted(wavelet_files.read_token_files(files).collect(), key=lambda r: r.start)
    encoder = Encoder(vocabulary())
    assert [(r.doc_id, r.ids) for r in rows] == [(i, encoder.ids(t) + bytes(4)) for i, t in ODD]
    assert {(r.start, r.ids_crc32) for r in wavelet_files.checksums(files).collect()} == {
        (r.start, zlib.crc32(r.ids)) for r in rows}
    ids = np.random.default_rng(0).integers(0, 90, 3000).astype("<u4")
    matrix = wavelet_files.load(b"".join(wavelet_files.dump(
        wavelet_files.WaveletMatrix.build(ids), np.arange(1), np.ones(1, bool), np.array([3000]))))[0]
    assert [matrix.access(n) for n in range(0, 3000, 11)] == ids[::11].tolist()
    assert matrix.positions(17) == np.flatnonzero(ids == 17).tolist()
    assert matrix.count(5, 100, 900) == (ids[100:900] == 5).sum() and matrix.count(4000) == 0


def test_token_counts_over_block_edges(spark, scratch):
    sizes = [0, 3, 0, 40, 7, 1]
    ids = [n for size in sizes for n in [5] * size + [9]] + [5, 5]
    np.array(ids, "<u2").tofile(f"{scratch}/a.bin")
    open(f"{scratch}/empty.bin", "wb").close()
    rows = sorted(token_counts.document_token_counts(token_counts.flat_files(spark, scratch), 9, block_tokens=8).collect(),
                  key=lambda r: r.document)
    assert [(r.document, r.n_tokens, r.ended) for r in rows] == [*((n, s, True) for n, s in enumerate(sizes)), (6, 2, False)]


def test_benchmark_passages(spark, documents):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "Lone"), (3, None), (4, "...")], "item_id long, text string")
    docs = documents((1, f"start {item.upper()} end"), (2, "one two three four five six seven eight nine"), (3, None),
                     (4, "a lone, LONE word"), (5, "É " + item.replace(" ", ", ")), (6, ""))
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.contamination(docs, items).collect()}
    assert found == {1: (14, 12, ["1"]), 2: (9, 0, []), 3: (0, 0, []), 4: (4, 2, ["2"]), 5: (13, 12, ["1"]), 6: (0, 0, [])}
    assert sorted(r.doc_id for r in decontamination.uncontaminated(docs, items).collect()) == [2, 3, 6]
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_quality_rules_and_classifier_reject_only_junk(documents):
    clean = [(n, prose(n, 40 + n)) for n in range(300)]
    symbols = [(1000 + n, " ".join(w + "***" for w in prose(n).split())) for n in range(20)]
    shouted = [(1100 + n, " ".join(w.upper() + "!!" for w in prose(n).split())) for n in range(20)]
    docs = documents(*clean, *symbols, *shouted, (2000, None), (2001, " "))
    ruled = {r.doc_id for r in quality_rules.quality_verdicts(docs).where("kept").collect()}
    assert {i for i, _ in clean} <= ruled and not ruled & {i for i, _ in symbols} and not ruled & {2000, 2001}
    kept = {r.doc_id for r in quality_model.quality_scores(docs).where("kept").collect()}
    assert kept == {i for i, _ in clean}
    assert quality_model.good_quality(docs).columns == docs.columns
    assert quality_rules.quality_verdicts(docs.limit(0)).count() == quality_model.quality_scores(docs.limit(0)).count() == 0


def test_repeated_words_are_counted(documents):
    eight = "a b c d e f g h"
    row = quality_rules.word_statistics(documents((1, f"{eight} x {eight} i\nline\nline\n\n#$"))).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (21, 2, 1, 16)


def test_toxicity_finds_unseen_texts(spark, documents):
    # "grubble" stands for an insult in these made-up texts.
    texts = [(n, prose(n, 60) + (" grubble" if n % 5 == 0 else "")) for n in range(400)]
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity.toxicity_scores(documents(*texts, (900, None)), labels).collect()}
    assert all((scores[n].score >= 0.3) == (n % 5 == 0) for n in range(300, 400)) and scores[900].score < 0.3
    assert scores[300].evidence[0].toxic == 1
    assert {r.score for r in toxicity.toxicity_scores(documents(*ODD), labels.limit(0)).collect()} == {0.0}


@pytest.mark.parametrize("terms, held, most", [(30, 4, 5), (6, 2, 3)])
def test_nearest_examples_are_exact(terms, held, most):
    """Also with many equal vectors; shuffled ids change no vote."""
    rng = np.random.default_rng(4)
    vectors = [(np.sort(rng.choice(terms, held, replace=False)), rng.integers(1, most, held)) for _ in range(500)]
    labels = rng.integers(0, 2, 500).tolist()
    rarity = rng.random(terms) + 1
    index = toxicity.BlockMaxIndex(vectors, labels, list(range(500)), rarity, 16)
    order = rng.permutation(500)
    shuffled = toxicity.BlockMaxIndex([vectors[n] for n in order], [labels[n] for n in order], rng.permutation(500).tolist(),
                                      rarity, 16)
    dense = np.zeros((500, terms))
    for n, (at, counts) in enumerate(vectors):
        dense[n, at] = index.weigh(at, counts)[1]
    for n in range(0, 500, 25):
        rows, cosines = index.nearest(*vectors[n], 10)
        found = np.repeat(cosines, index.sizes[rows])[:10]
        assert found == pytest.approx(np.sort(dense @ dense[n])[::-1][:10], abs=1e-6)
        assert index.share(rows, cosines) == shuffled.share(*shuffled.nearest(*vectors[n], 10))


def test_shards_are_even_and_stable(documents, scratch):
    names = [f"s{n}" for n in range(10)]
    before, after = sharding.slot_table(names), sharding.slot_table(names[:-1])
    share = np.bincount(before)
    assert share.max() - share.min() <= 1
    assert np.mean([a != b for a, b in zip(before, after, strict=True) if a != 9]) < 0.1
    docs = documents(*ODD).withColumn("shard", F.lit("old"))
    written = sharding.write_shards(docs, f"{scratch}/shards", names)
    assert written.count() == len(ODD) and written.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_main_text_leaves_out_surroundings(spark):
    page = """<body class="no-comments"><div id=wrap><header><h1>Site</h1></header><div class=menu><a href=x>Home</a></div>
        <div class=content><div class=post><h1>Title &amp; more</h1><p>A paragraph with a <a href=y>link</a>ed word in it.
        <p>Short.<script>var p = "</p>";</script></div></div><div class=sidebar><p>Aside</div>
        <div id=comments><p>A reader's long comment without any link at all, quite dense.</div></div><footer>f</footer>"""
    assert main_text(page) == "Title & more A paragraph with a linked word in it. Short."
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (3, "v", "<p>a<p>b")],
                                  "page_id long, url string, html string")
    assert sorted((r.page_id, len(r.text)) for r in extract_text(pages).collect()) == [(1, 57), (2, 0), (3, 0), (3, 3)]


def test_main_text_keeps_every_section_without_an_article_element():
    sections = [[prose(10 * n + k, 45) for k in range(5 - n)] for n in range(3)]
    menu = "<div><a href=x>First entry</a> <a href=y>Second entry</a></div>"
    body = "".join(f"<section>{''.join(f'<p>{p}</p>' for p in s)}</section>" for s in sections)
    expected = " ".join(p for s in sections for p in s)
    assert main_text(f"<body>{menu}{body}<footer>f</footer></body>") == expected
    assert main_text(f"<body><div>{body.replace('</section><section>', '</section></div><div><section>')}</div></body>") == expected


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_looks_into_frames_with_telling_names(tag):
    first, second = prose(1, 60), prose(2, 60)
    page = f"""<body><div class="layout has-sidebar"><div class="content-sidebar-wrap"><{tag}><h1>Title</h1><p>{first}</p>
        <h2 id="search-algorithms">Search</h2><section id="related-work"><p>{second}</p></section></{tag}></div>
        <div class="sidebar"><p>{prose(3, 20)}</p></div><div id="comments"><p>{prose(4, 300)}</p></div></div></body>"""
    assert main_text(page) == f"Title {first} Search {second}"


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("inside, text", [
    ('<div id="related-work"><p>Other work.</p></div>', "Other work."),
    ('<div class="search-results"><p>Found.</p></div>', "Found."),
    ('<table class="social-statistics"><tr><td>12<td>13</table>', "12 13"), ('<h2 class="related">Kin</h2>', "Kin"),
    ('<p>caf<img src="x">eteria, wo<x-y>rd</x-y>s<br>end</p>', "cafeteria, words end"),
    ('<div class="share-buttons">Share this</div><div id="comments"><p>Nice one!</p></div>', "")])
def test_main_text_keeps_what_belongs_to_the_article(tag, inside, text):
    first, second = prose(1, 60), prose(2, 60)
    page = f"""<body><nav><a href=x>Menu</a></nav><div class="ad">Buy now.</div><{tag}><h1>Title</h1><p>{first}</p>{inside}
        <p>{second}</p></{tag}><footer>End</footer></body>"""
    assert main_text(page) == " ".join(["Title", first, *([text] if text else []), second])


def test_main_text_does_not_depend_on_the_article_tag(data_dir):
    pages = pq.read_table(f"{data_dir}/sf0.1/pages.parquet", columns=["html"])["html"].to_pylist()
    for html in pages[::5] + [p for p in pages if len(p) < 1500]:
        assert main_text(html) == main_text(html.replace("<article", "<div").replace("</article", "</div"))


def test_filters_reject_rows_not_ids(spark, documents):
    item = "one two three four five six seven eight nine ten eleven twelve"
    clean = [(None, prose(1)), (None, prose(2)), (7, prose(3)), *((100 + n, prose(100 + n)) for n in range(60))]
    expected = sorted(text for _, text in clean)
    junk = " ".join(w.upper() + "!!***" for w in prose(4).split())
    for filtered in (quality_model.good_quality(documents(*clean, (None, junk), (7, junk), (None, ""))),
                     quality_rules.acceptable(documents(*clean, (None, "too short"), (7, "too short"), (None, None))),
                     decontamination.uncontaminated(documents(*clean, (None, item), (7, item)), spark.createDataFrame(
                         [(1, item)], "item_id long, text string"))):
        assert filtered.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert sorted(r.text for r in filtered.collect()) == expected


def test_near_duplicates_do_not_depend_on_ids(documents, monkeypatch):
    # Texts "0", "3", ... stand for fingerprints with these bits.
    monkeypatch.setattr(near_duplicates, "fingerprints", lambda docs, *_, keep=(), **__: docs.select(
        "doc_id", F.col("text").cast("long").alias("fingerprint"), *[F.col(f"`{c}`") for c in keep]))
    far = str(0xFF00)
    docs = documents((1, "0"), (None, "3"), (2, "15"), (1, far), (None, str(0xFF0000)), (None, str(0xFF0000)), (2, "15"))
    groups = {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {(1, 0, 1), (None, 3, 1), (2, 15, 1), (1, 0xFF00, 1), (None, 0xFF0000, None)}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, str(0xFF0000)), (1, "0"), (1, far)]


def test_samples_keep_their_size_on_very_large_tables(spark, monkeypatch):
    rows = spark.range(200_000)
    monkeypatch.setattr(type(rows), "count", lambda _: 10**11)  # as if these were some of very many rows
    drawn = len(support.draw(rows, 10**9, "id").collect())
    assert 1800 < drawn < 2200
    assert (support.hash_bound(20_000, 10**11) + 2**63) / 2**64 == pytest.approx(2e-7)


def test_pipeline_pieces_join_to_training_sequences(spark, documents):
    docs = documents(*[(n, prose(n, 20 + 40 * n)) for n in range(40)])
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    whole = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    encode, pieces = Encoder(vocabulary()).ids, defaultdict(bytes)
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id] += whole[r.sequence_id].ids[4 * r.offset:4 * (r.offset + r.length)]
    assert pieces == {r.doc_id: encode(r.text) + (2).to_bytes(4, "little") for r in docs.collect()}
    assert all(len(r.ids) == 4 * r.n_tokens <= 4096 for r in whole.values())
