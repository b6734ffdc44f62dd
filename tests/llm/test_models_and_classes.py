"""Near-duplicates, classifiers, surrogates and mixing on small made-up corpora."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from sensorium.llm import components, language_id, mixing, quality_classifier, simhash, surrogates, toxicity
from sensorium.llm.components import connected_components
from sensorium.llm.storage import stored


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_classes(bits, distance=2):
    parent = list(range(len(bits)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(bits):
        for j in range(i):
            if (one ^ bits[j]).bit_count() <= distance:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(bits))]


def test_look_up_leaves_the_probes_on_the_executors(spark, capsys):
    bits = spark.range(100).select(F.col("id").alias("bits"))
    filed = simhash.segment_tables(bits, 0).withColumnRenamed("bits", "found")
    met = simhash.looked_up(simhash.segment_tables(bits, 1), filed)
    met.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert met.where("bits = found").count() >= 200


def test_near_duplicates_broadcast_no_table(spark, monkeypatch, capsys):
    def explained(table, name):
        table.explain()
        return stored(table, name)

    for module in (components, simhash):
        monkeypatch.setattr(module, "stored", explained)
    documents = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    simhash.keep_one_per_class(documents).explain()
    simhash.near_duplicate_classes(documents).explain()
    connected_components(spark.range(40).selectExpr("id AS a", "id + 1 AS b")).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_near_duplicate_classes(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=120)) for _ in range(20)]
    texts += [text.upper() for text in texts[:5]] + [text + " more" for text in texts[:9]] + [None, "", "one", "One", "two words"]
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, bits long").repartition(4)
    rows = sorted(simhash.near_duplicate_classes(documents).collect())
    bits = [plain_fingerprint(text) for text in texts]
    assert [row.fingerprint for row in rows] == [f"{b:016x}" for b in bits]
    assert [row.component_id for row in rows] == plain_classes(bits)
    kept = simhash.keep_one_per_class(documents.unionByName(documents))
    assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(plain_classes(bits)))
    assert simhash.near_duplicate_classes(documents.limit(0)).count() == 0


def test_different_texts_without_a_key_or_with_the_same_key_stay(spark):
    draw = random.Random(4)
    one, two, three, four, five = (" ".join(draw.choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=120)) for _ in range(5))
    rows = [(None, one), (None, two), (None, two.upper()), (None, three), (1, three), (2, three), (2, four), (2, five), (2, five)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(row.doc_id, row.text.lower()) for row in simhash.keep_one_per_class(documents).collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (None, two), (1, three), (2, four), (2, five)], key=str)


def test_links_at_every_distance(spark):
    base = 0x0123456789ABCDEF
    flips = [(), (0,), (1, 2), (31, 32), (63,), (40, 50, 60), (5, 6, 7, 8)]
    bits = [base ^ sum(1 << b for b in flip) for flip in flips]
    frame = spark.createDataFrame([(b - (1 << 64) if b >> 63 else b,) for b in bits], "bits long")
    nodes = {row.node: row.component for row in connected_components(simhash.linked_fingerprints(frame)).collect()}
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    found = [nodes.get(b, b) for b in signed]
    want = plain_classes(bits)
    assert all((found[i] == found[j]) == (want[i] == want[j]) for i in range(len(bits)) for j in range(i))


@pytest.mark.parametrize(("segment_bits", "crowded", "distance"), [(32, 2, 2), (16, 64, 2), (16, 3, 4)])
def test_families_of_near_copies(spark, monkeypatch, segment_bits, crowded, distance):
    monkeypatch.setattr(simhash, "SEGMENT_BITS", segment_bits)
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(distance)
    bits = set()
    for _ in range(12):
        base = draw.getrandbits(64)
        bits |= {base ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(0, distance + 2))) for _ in range(15)}
    bits = sorted(bits)
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    links = simhash.linked_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long"), distance)
    nodes = dict(connected_components(links).collect())
    names = [nodes.get(b, b) for b in signed]
    assert [names.index(name) for name in names] == plain_classes(bits, distance)


def test_long_chains_are_one_component(spark):
    edges = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(edges.unionByName(spark.createDataFrame([(1000, 1001), (7, 7)], "a long, b long")))
    assert len({row.component for row in found.where("node < 1000").collect()}) == 1
    assert found.count() == 402


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts in two invented languages, some with insults."""
    draw, rows = random.Random(8), []
    sounds = {"xa": ["ka", "lo", "mi", "tu", "ra"], "yb": ["sch", "ein", "ter", "ung", "ost"]}
    for i in range(600):
        lang = draw.choice(["xa", "yb"])
        words = ["".join(draw.choices(sounds[lang], k=draw.randint(1, 4))) for _ in range(80)]
        toxic = i % 5 == 0
        if toxic:
            words[draw.randrange(80)] = draw.choice(["blockhead", "nitwit"])
        if i % 7 == 0:
            words = [f"{word}%%%" for word in words]
        rows.append((i, " ".join(words), lang, int(toxic), int(i % 7 != 0), f"site{i % 3}"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int, source string").repartition(4).persist()


def odd_rows(spark):
    return spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "123 !!"), (3, "ka" * 50_000)], "doc_id long, text string")


def test_languages_of_held_out_texts(spark, corpus):
    profiles = language_id.learn_profiles(corpus.where("doc_id % 2 = 0"))
    found = language_id.identify(corpus.where("doc_id % 2 = 1"), profiles)
    assert found.where("language.lang != lang OR language.score NOT BETWEEN 0 AND 1").count() == 0
    odd = [row.language.lang for row in language_id.identify(odd_rows(spark), profiles).collect()]
    assert odd.count("und") == 4
    assert language_id.learn_profiles(corpus.limit(0)) == {}
    assert language_id.identify(odd_rows(spark), {}).where("language.lang != 'und'").count() == 0


def test_toxicity_of_held_out_texts(spark, corpus):
    model = toxicity.learn_toxicity(corpus.where("doc_id % 2 = 0"), corpus.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(corpus.where("doc_id % 2 = 1"), model)
    right = scored.where((F.col("toxicity") >= 0.3) == (F.col("toxic") == 1)).count()
    assert right >= 0.97 * scored.count()
    odd = toxicity.score_toxicity(odd_rows(spark), model)
    assert odd.where("toxicity BETWEEN 0 AND 1").count() == 5
    assert toxicity.learn_toxicity(corpus, corpus.select("doc_id", "toxic").limit(0)).weights.size == 0


def test_quality_scores(spark, corpus):
    model = quality_classifier.learn_quality(corpus.where("doc_id % 2 = 0").withColumn("label", F.lit("x")), corpus.select("doc_id", "quality"))
    scored = quality_classifier.score_quality(corpus, model, F.col("source"), F.col("lang")).join(corpus, "doc_id")
    assert scored.count() == 600
    assert scored.where(F.col("kept") != (F.col("quality") == 1)).count() <= 6
    one_class = quality_classifier.learn_quality(corpus, corpus.select("doc_id", F.lit(1).alias("quality")))
    none = F.lit(None).cast("string")
    assert quality_classifier.score_quality(odd_rows(spark), one_class, none, none).count() == 5
    assert quality_classifier.score_quality(corpus.limit(0), 0.5, F.col("source"), F.col("lang")).count() == 0


def test_small_sites_are_shrunk(spark):
    groups = spark.createDataFrame([("big", 900.0, 1000), ("tiny", 0.0, 1), ("other", 450.0, 900)], "host string, total double, n long")
    means = {row.host: row.mean for row in quality_classifier.shrunk_means(groups, ["host"], F.lit(0.7)).collect()}
    assert abs(means["big"] - 0.9) < 0.05
    assert means["tiny"] > 0.3


def test_surrogates(spark):
    # Made-up personal data.
    text = (
        "Mail Ann.Lee@mail.test or ANN.LEE@MAIL.TEST, call +1 (212) 555-0199 or +1 212 555 0199, host 10.20.30.40."
        ' Card 4111 1111 1111 1111, token = "00112233445566778899aabbccddeeff00112233". Mrs. Smith met Mr. Smith and Госпожа Иванова. In 2024, 3.5%'
    )
    documents = spark.createDataFrame([(1, text, 0), (2, "Mrs Smith", 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, n_chars long")
    rows = {row.doc_id: row for row in surrogates.replace_personal_data(documents, "secret").collect()}
    new = rows[1].text
    for original in ("Ann.Lee", "ANN.LEE", "555-0199", "555 0199", "10.20.30.40", "4111 1111", "00112233", "Smith", "Иванова"):
        assert original not in new
    mails = [word.strip(",") for word in new.split() if "@" in word]
    assert mails[0].upper() == mails[1]
    assert new.endswith("In 2024, 3.5%")
    assert rows[1].n_chars == len(new)
    assert rows[2].text.split()[1] in new
    assert (rows[3].text, rows[4].text) == (None, "")


def test_whole_names_and_unseparated_numbers():
    # Made-up personal data.
    text = (
        "Mrs. Mary Smith called Dr. Jones at +12125550199, or +1 212 555 0199. Smith has 123-45-6789 and Jones card 4111-1111-1111-1111."
        " My name is Ana Ruiz. The run took 1700000000000 ms; Mary left, smith did not."
    )
    new = surrogates.replace_entities(text, lambda kind, one: surrogates.surrogate(kind, one, "k"))
    for original in ("Mary", "Smith", "Jones", "2125550199", "212 555", "123-45-6789", "4111", "Ana", "Ruiz"):
        assert original not in new
    words = new.replace(".", "").replace(",", "").split()
    assert words[2] == words[13] and words[5] == words[17]
    first, second = re.findall(r"\+[\d ]+\d", new)
    assert first == second.replace(" ", "") != "+12125550199"
    card = next(word for word in new.replace('. ', ' ').split() if word.count("-") == 3)
    assert surrogates.is_card(card) and len(card) == 19
    assert "took 1700000000000 ms" in new and new.endswith("smith did not.")


def test_very_long_unbroken_texts_take_linear_time():
    for text in ("a" * 1_000_000 + " @ b@", "1" * 1_000_000 + "@", "A-" * 500_000 + " x@y", "Mr " * 300_000, "1 " * 500_000):
        assert surrogates.replace_entities(text, lambda kind, one: one) == text


def test_number_surrogates_never_meet():
    found = {surrogates.surrogate("phone", f"{i // 1000:03d}-{i % 1000:03d}-1000", "k") for i in range(3000)}
    assert len(found) == 3000
    assert len({surrogates.permuted(i, 10, 100, "k") for i in range(1000)}) == 1000


def test_rates_meet_the_targets(spark, corpus):
    labels = corpus.select("doc_id", F.when(F.col("quality") == 1, "good").otherwise("poor").alias("domain"))
    model = mixing.learn_domains(corpus, labels.where("doc_id % 2 = 0"))
    rated = mixing.document_rates(corpus, model, {"good": 0.95, "poor": 0.05})
    sums = rated.select(F.explode("domains").alias("domain", "p"), (F.col("tokens") * F.col("rate")).alias("t"))
    totals = {row.domain: row.t for row in sums.groupBy("domain").agg(F.sum(F.col("p") * F.col("t")).alias("t")).collect()}
    assert abs(totals["good"] / sum(totals.values()) - 0.95) < 0.01
    assert rated.where("rate < 0").count() == 0
    mixed = mixing.mix_documents(corpus, model, {"good": 0.95, "poor": 0.05})
    assert mixed.columns == corpus.columns
    assert mixed.where("quality = 1").count() == corpus.where("quality = 1").count()
    assert mixed.where("quality = 0").count() < corpus.where("quality = 0").count()


def test_a_scarce_domain_is_repeated_and_costs_no_other_document(spark, corpus):
    domain = F.when(F.col("quality") == 1, "good").otherwise("poor").alias("domain")
    few = corpus.where("quality = 1").unionByName(corpus.where("quality = 0").orderBy("doc_id").limit(2))
    model = mixing.learn_domains(few, few.select("doc_id", domain))
    mixed = mixing.mix_documents(few, model, {"good": 0.9, "poor": 0.1})
    counts = {row.quality: (row["n"], row["ids"]) for row in mixed.groupBy("quality").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("ids")).collect()}
    good = few.where("quality = 1").count()
    assert counts[1] == (good, good)
    assert counts[0][1] == 2
    assert abs(counts[0][0] - good / 9) < 0.1 * good / 9


def test_small_rates_take_effect(spark):
    """Domains that are easy to tell apart, one of them wanted at a hundredth of what there is."""
    text = F.when(F.col("id") % 2 == 0, "fine calm text").otherwise("harsh loud noise")
    many = spark.range(20000).select(F.col("id").alias("doc_id"), text.alias("text"), (F.col("id") % 2).alias("harsh"))
    model = mixing.learn_domains(many, many.select("doc_id", F.when(F.col("harsh") == 1, "harsh").otherwise("fine").alias("domain")))
    mixed = mixing.mix_documents(many, model, {"fine": 0.99, "harsh": 0.01})
    counts = {row.harsh: row["count"] for row in mixed.groupBy("harsh").count().collect()}
    assert counts[0] == 10000
    assert 60 <= counts[1] <= 145


def test_rates_without_anything_to_balance(spark, corpus):
    nothing = mixing.learn_domains(corpus, corpus.select("doc_id", F.lit("x").alias("domain")).limit(0))
    assert mixing.document_rates(odd_rows(spark), nothing, {"x": 1.0}).where("rate = 1").count() == 5
    model = mixing.learn_domains(corpus, corpus.select("doc_id", F.lit("x").alias("domain")))
    assert mixing.document_rates(corpus.limit(0), model, {"x": 1.0}).count() == 0
    assert mixing.document_rates(odd_rows(spark), model, {"y": 1.0}).count() == 5
