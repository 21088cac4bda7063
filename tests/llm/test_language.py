from __future__ import annotations

from orderlens.llm import jobs, language
from tests.conftest import data_dir
from tests.llm.corpus import SYLLABLES, prose

# The Universal Declaration of Human Rights in languages that no sample document is in.
UNSEEN_LANGUAGES = [
    "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza e devono agire gli uni verso gli altri in spirito di fratellanza. Ad ogni individuo spettano tutti i diritti e tutte le libertà, senza distinzione alcuna, per ragioni di razza, di colore, di sesso, di lingua, di religione, di opinione politica o di altro genere.",
    "Alle mensen worden vrij en gelijk in waardigheid en rechten geboren. Zij zijn begiftigd met verstand en geweten, en behoren zich jegens elkander in een geest van broederschap te gedragen. Een ieder heeft aanspraak op alle rechten en vrijheden, zonder enig onderscheid van welke aard ook, zoals ras, kleur, geslacht, taal, godsdienst, politieke of andere overtuiging.",
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa. Każdy człowiek posiada wszystkie prawa i wolności bez względu na różnice rasy, koloru, płci, języka, wyznania, poglądów politycznych i innych.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä. Jokainen on oikeutettu kaikkiin oikeuksiin ja vapauksiin ilman minkäänlaista rotuun, väriin, sukupuoleen, kieleen, uskontoon tai poliittiseen mielipiteeseen perustuvaa erotusta.",
    "Todos os seres humanos nascem livres e iguais em dignidade e em direitos. Dotados de razão e de consciência, devem agir uns para com os outros em espírito de fraternidade. Todos podem invocar os direitos e as liberdades, sem distinção alguma, nomeadamente de raça, de cor, de sexo, de língua, de religião, de opinião política ou outra.",
    "Alla människor är födda fria och lika i värde och rättigheter. De har utrustats med förnuft och samvete och bör handla gentemot varandra i en anda av gemenskap. Var och en är berättigad till alla de rättigheter och friheter utan åtskillnad av något slag, såsom ras, hudfärg, kön, språk, religion, politisk eller annan uppfattning.",
    "Všichni lidé rodí se svobodní a sobě rovní co do důstojnosti a práv. Jsou nadáni rozumem a svědomím a mají spolu jednat v duchu bratrství. Každý má všechna práva a všechny svobody bez jakéhokoli rozlišování, zejména podle rasy, barvy, pohlaví, jazyka, náboženství, politického nebo jiného smýšlení.",
    "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve birbirlerine karşı kardeşlik zihniyeti ile hareket etmelidirler. Herkes, ırk, renk, cinsiyet, dil, din, siyasi veya diğer herhangi bir akide farkı gözetilmeksizin bütün haklardan ve hürriyetlerden istifade edebilir.",
]


def test_unseen_texts_get_their_language(spark):
    rows = [(prose(i, 5 + i % 60, s), name) for name, s in SYLLABLES.items() for i in range(60)]
    model = language.fit_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    unseen = [(prose(1000 + i, 8, s), name, 0.5) for name, s in SYLLABLES.items() for i in range(40)]
    odd = [(None, "null", 0.5), ("", "empty", 0.5), ("12 % 34\n", "digits", 0.5)]
    odd += [(text, "signs", 0.5) for text in ("€ 100 – 200", "…", "★★★★☆", "😀 👍🏽", "«12»", "٣٤")]
    got = language.identified(spark.createDataFrame([*unseen, *odd], "text string, real string, weight double"), model)
    assert got.columns == ["text", "real", "weight", "lang_pred", "score", "rejected"]
    rows = got.collect()
    assert all(r.lang_pred == r.real and not r.rejected and 0 < r.score <= 1 for r in rows if r.real in SYLLABLES)
    assert all(r.lang_pred == "und" and r.score == 0 and r.rejected for r in rows if r.real not in SYLLABLES)


def test_no_known_language(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert language.identified(docs, language.fit_languages(docs)).collect()[0].lang_pred == "und"


def test_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    got = jobs.languages(spark, data_dir("sf0.01"))
    known = got.join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right = known.selectExpr("avg(int(lang = lang_pred)) share", "count(*) n").first()
    assert got.count() == docs.count() and right.n > 50 and right.share > 0.97


def test_unseen_languages_are_rejected_and_known_documents_stay(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~jobs.held_out()))
    unseen = spark.createDataFrame([(text,) for text in UNSEEN_LANGUAGES], "text string")
    assert language.identified(unseen, model).where("not rejected").count() == 0
    assert language.identified(docs, model).where("rejected").count() <= 0.001 * docs.count()


def test_cutoffs_of_languages_known_from_few_texts(spark):
    rows = [(prose(i, 30, s), name) for name, s in SYLLABLES.items() for i in range(1 if name == "cc" else 40)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    longer = [(prose(1000 + i, 300, s), name) for name, s in SYLLABLES.items() for i in range(10)]
    got = language.identified(spark.createDataFrame(longer, "text string, real string"), model)
    assert got.where("rejected or lang_pred <> real").count() == 0


def test_copies_are_sampled_once(spark):
    rows = [(prose(i % 3000 if i < 3000 else i % 5, 8), "aa") for i in range(12000)]
    got = [row.text for row in language.sampled(spark.createDataFrame(rows, "text string, lang string"), 300).collect()]
    assert len(got) == len(set(got)) and 200 < len(got) < 400
    # Many copies take no other text's place.
    assert language.sampled(spark.createDataFrame(rows, "text string, lang string"), 4000).count() == 3000
