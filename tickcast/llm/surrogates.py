"""Replace personal data in texts by consistent surrogates.

Found are e-mail addresses, phone, card and social security numbers, IPv4 addresses,
and names after a form of address. A shorter name in the same text ("Mr. Smith" or
just "Smith" beside "Mr. John Smith") is the same person; if it fits several, it is
the one with most names, then the first mentioned. An entity gets the same surrogate wherever it occurs,
in any letter case, and no two entities share one; a surrogate is never an
entity of the corpus itself. Surrogates keep kind and format: digits stay
digits and punctuation stays in place, valid card numbers stay valid, private
addresses stay private, and names keep gender, script and number of words.

Surrogates are derived from a secret key by SHA-256. Whoever has the key can
test guesses, so keep it like one. A null text stays null. Rows equal in
``doc_id`` and ``text`` are the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus, text_identity
from tickcast.session import materialize, new_run_dir

KEY_CONF = "spark.tickcast.surrogateKey"
# Used where no key is set: fine for trials, not for data that leaves the house.
TRIAL_KEY = "trial-key"


def _written(titles: str) -> str:
    return f"{titles}|{titles.upper()}"


MALE = _written("Mr|Herr|Herrn|Monsieur|Señor|Sr|Господин|Г-н")
FEMALE = _written("Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Г-жа")
EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*"
         r"(?<=\.[A-Za-z]{2,24})")
PHONE = (r"(?<![\w+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)"
         r"|(?<![\w+])\(\d{3}\) ?\d{3}-\d{4}(?![\w-])")
SOCIAL = r"(?<![\w.+-])\d{3}-\d{2}-\d{4}(?![\w-]|\.\d)"
CARD = r"(?<![\w.+-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\w-]|\.\d)"
ADDRESS = (r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
           r"(?!\w|\.\d)")
PERSON = (rf"(?<![\p{{L}}-])(?:{MALE}|{FEMALE})\.? \p{{Lu}}\p{{L}}{{1,40}}"
          r"(?: \p{Lu}\p{L}{1,40}){0,2}")
ENTITY = "|".join([EMAIL, PHONE, SOCIAL, CARD, ADDRESS, PERSON])

# Syllables that surrogate names are made of, and the endings that mark gender.
LATIN = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split()
CYRILLIC = "ба бе би бо да де ди до ка ке ки ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро".split()


def _kind(mention: Column) -> Column:
    return (F.when(mention.contains("@"), "email")
            .when(mention.rlike(r"^[+(]"), "phone")
            .when(mention.rlike(rf"^{SOCIAL}$"), "social")
            .when(mention.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "address")
            .when(mention.rlike(r"^\d"), "card")
            .when(mention.rlike(rf"^(?:{MALE})\.? "), "man")
            .when(mention.rlike(rf"^(?:{FEMALE})\.? "), "woman").otherwise("bare"))


def _name(mention: Column) -> Column:
    return F.regexp_replace(mention, rf"^(?:{MALE}|{FEMALE})\.? ", "")


def _entity(kind: Column, mention: Column) -> Column:
    """What identifies an entity: its mention without letter case and form of address."""
    return F.lower(F.when(kind.isin("man", "woman"), _name(mention)).otherwise(mention))


def _endings(name: Column) -> Column:
    """The name, and what is left of it without its first words; names have three at most."""
    return F.array_distinct(F.array(name, F.substring_index(name, " ", -2),
                                    F.substring_index(name, " ", -1)))


def _pattern(text: Column) -> Column:
    """Pattern of the entities in ``text``: its people also count without a form of address."""
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)),
                                  lambda mention: _endings(_name(mention))))
    written = F.array_distinct(F.concat(names, F.transform(names, F.upper),
                                        F.transform(names, F.initcap)))
    # Downwards, so that a name comes before its own beginning.
    bare = F.concat(F.lit(rf"{ENTITY}|(?<![\p{{L}}-])(?=\p{{Lu}})(?:"),
                    F.array_join(F.sort_array(written, asc=False), "|"), F.lit(r")(?![\p{L}-])"))
    return F.when(F.size(names) > 0, bare).otherwise(ENTITY)


def _with_people(mentions: DataFrame) -> DataFrame:
    """Mentions of people with the ``kind`` and ``entity`` of the fullest name they fit.

    Adds ``words``, the number of words that the mention itself gives of the name.
    """
    count = F.size(F.split("entity", " "))
    people = (mentions.where(F.col("kind").isin("man", "woman"))
              .select("id", F.struct((-count).alias("words"), "at", "kind", "entity").alias("person"),
                      F.explode(_endings(F.col("entity"))).alias("called"))
              .select("id", "called", "person", F.explode(F.array("person.kind", F.lit("bare")))
                      .alias("called_as"))
              .groupBy("id", "called", "called_as").agg(F.min("person").alias("person")))
    return (mentions.withColumnsRenamed({"kind": "called_as", "entity": "called"})
            .join(people, ["id", "called", "called_as"], "left")
            .select("id", "at", "mention", F.size(F.split("called", " ")).alias("words"),
                    F.coalesce("person.kind", "called_as").alias("kind"),
                    F.coalesce("person.entity", "called").alias("entity")))


def _byte(i: Column) -> Column:
    """Keyed pseudo-random number from 0 to 255; wraps after 64 places."""
    place = F.pmod(i, F.lit(64)) * 2 + 1
    return F.conv(F.substring(F.col("stream"), place, F.lit(2)), 16, 10).cast("int")


def _pick(letters: str, i: Column) -> Column:
    return F.substring(F.lit(letters), F.pmod(_byte(i), F.lit(len(letters))) + 1, F.lit(1))


def _scrambled(text: Column) -> Column:
    """Every digit and ASCII letter replaced by another of its sort; the rest stays."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: (
        F.when(c.rlike("[0-9]"), _pick("0123456789", i))
        .when(c.rlike("[a-z]"), _pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c))), "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _number(card: Column, entity: Column) -> Column:
    """The card number with a last digit that makes it as valid as the original."""
    plain = F.regexp_replace(card, "[ -]", "")
    body = F.expr("substring(card, 1, length(card) - 1)")
    digits = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: _luhn(
        F.concat(F.regexp_replace(body, "[ -]", ""), d)))
    return F.when(_luhn(F.regexp_replace(entity, "[ -]", "")) & ~_luhn(plain),
                  F.concat(body, digits[0])).otherwise(card)


def _person(attempt: int) -> Column:
    """A name of as many words; every further attempt may use longer ones."""
    def word(i: Column) -> Column:
        syllables = [F.when(F.col("cyrillic"), F.get(F.array(*map(F.lit, CYRILLIC)), at))
                     .otherwise(F.get(F.array(*map(F.lit, LATIN)), at))
                     for at in (F.pmod(_byte(i * 20 + k), F.lit(len(LATIN)))
                                for k in range(4 + min(attempt, 12)))]
        ending = (F.when(F.col("cyrillic"), F.when(F.col("kind") == "man", "н").otherwise("ная"))
                  .otherwise(F.when(F.col("kind") == "man", "n").otherwise("na")))
        return F.initcap(F.concat(*syllables, ending))

    return F.array_join(F.transform(F.split("entity", " "), lambda _, i: word(i)), " ")


def _surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add each entity's ``surrogate`` of one attempt.

    Few numbers look exactly like some entities, and a corpus can hold most of them.
    From the third attempt on, phone numbers may leave their exchange and private
    addresses their network; later attempts add a digit each, or a port.
    """
    wider, longer = attempt >= 2, max(0, attempt - 5)
    seed = F.concat_ws("\x1f", F.lit(key), "kind", "entity", F.lit(str(attempt)))
    seeded = entities.withColumns({
        "stream": F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256)),
        "cyrillic": F.col("entity").rlike(r"\p{IsCyrillic}")})
    seeded = seeded.withColumn("card", F.concat(F.substring("entity", 1, 1),
                                                _scrambled(F.expr("substring(entity, 2)"))))
    country = F.regexp_extract("entity", r"^\+\d{1,3}", 0)
    phone = F.concat(country, _scrambled(F.expr(
        r"substring(entity, length(regexp_extract(entity, '^\\+\\d{1,3}', 0)) + 1)")))
    # Exchange 555 belongs to invented numbers, and stays.
    fiction = F.locate("555-", F.col("entity"))
    if not wider:
        phone = F.when(fiction > 0, F.overlay(phone, F.lit("555"), fiction)).otherwise(phone)
    phone = F.concat(phone, *[_pick("0123456789", F.lit(40 + i % 20)) for i in range(longer)])
    octets = [_byte(F.lit(i)).cast("string") for i in range(1, 4)]
    private = F.col("entity").rlike(r"^(10|127|192\.168|172\.(1[6-9]|2\d|3[01]))\.")
    first = F.when(private & F.lit(not wider), "10").otherwise(
        (_byte(F.lit(0)) % 15 + 240).cast("string"))
    port = [F.lit(":"), (_byte(F.lit(4)) * 256 + _byte(F.lit(5))).cast("string")] if longer else []
    mail = F.concat(_scrambled(F.substring_index("entity", "@", 1)), F.lit("@"),
                    *[_pick("abcdefghijklmnopqrstuvwxyz", F.lit(50 + i)) for i in range(6)],
                    F.lit(".example.com"))
    return seeded.withColumn(
        "surrogate", F.when(F.col("kind") == "email", mail)
        .when(F.col("kind").isin("phone", "social"), phone)
        .when(F.col("kind") == "address", F.concat(F.concat_ws(".", first, *octets), *port))
        .when(F.col("kind") == "card", _number(F.col("card"), F.col("entity")))
        .otherwise(_person(attempt))).select("kind", "entity", "surrogate")


def assign_surrogates(entities: DataFrame, key: str, work_dir: str) -> DataFrame:
    """Give every entity (distinct ``kind``, ``entity``) a surrogate of its own.

    An entity draws again while its surrogate is taken by another (the
    alphabetically first keeps it) or is itself an entity of the corpus. There
    are ever more surrogates to draw from, so a few attempts settle all.
    """
    spark = entities.sparkSession
    entities = materialize(entities, f"{work_dir}/entities")
    real = entities.select(F.col("entity").alias("lowered")).distinct()
    waiting, settled, attempt = entities, [], 0
    while True:
        drawn = materialize(_surrogates(waiting, key, attempt), f"{work_dir}/drawn-{attempt}")
        free = (drawn.withColumn("lowered", F.lower("surrogate")).join(real, "lowered", "left_anti")
                .groupBy("lowered").agg(F.min(F.struct("kind", "entity", "surrogate")).alias("one")))
        for path in settled:
            taken = spark.read.parquet(path).select(F.lower("surrogate").alias("lowered"))
            free = free.join(taken, "lowered", "left_anti")
        settled.append(f"{work_dir}/settled-{attempt}")
        done = materialize(free.select("one.*"), settled[-1])
        waiting = drawn.drop("surrogate").join(done, ["kind", "entity"], "left_anti")
        attempt += 1
        if waiting.isEmpty():
            return spark.read.parquet(*settled)


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Texts with surrogates.

    Returns the input's row as ``document`` (its ``text`` as it was), the new
    ``text`` and ``n_replaced``, the number of mentions replaced.
    """
    spark = docs.sparkSession
    key = key or spark.conf.get(KEY_CONF, TRIAL_KEY)
    work = new_run_dir(spark, "surrogates")
    found = docs.where(F.col("text").rlike(ENTITY)).select(
        text_identity().alias("id"), F.posexplode(F.regexp_extract_all(
            "text", _pattern(F.col("text")), F.lit(0))).alias("at", "mention")).distinct()
    kind = _kind(F.col("mention"))
    mentions = materialize(found.withColumn("kind", kind).withColumn(
        "entity", _entity(F.col("kind"), F.col("mention"))), f"{work}/found")
    mentions = materialize(_with_people(mentions), f"{work}/mentions")
    known = assign_surrogates(mentions.select("kind", "entity").distinct(), key, work)
    named = F.col("kind").isin("man", "woman", "bare")
    surrogate = F.when(named, F.array_join(F.slice(F.split("surrogate", " "), -F.col("words"),
                                                   F.col("words")), " ")).otherwise(F.col("surrogate"))
    address = F.when(named, F.regexp_extract("mention", rf"^(?:{MALE}|{FEMALE})\.? ", 0))
    capitals = (F.upper("mention") == F.col("mention")) & F.col("mention").rlike(r"\p{L}")
    new = F.concat(F.coalesce(address, F.lit("")), F.when(capitals, F.upper(surrogate))
                   .otherwise(surrogate))
    replaced = mentions.join(known, ["kind", "entity"]).groupBy("id").agg(F.sort_array(
        F.collect_set(F.struct("at", new.alias("new")))).alias("mentions"))
    rows = docs.select(text_identity().alias("identity"), F.struct("*").alias("document"))
    joined = rows.join(replaced, rows["identity"] == replaced["id"], "left").withColumn(
        "rest", F.when(F.col("mentions").isNotNull(), F.split("document.text", _pattern(F.col("document.text")))))
    whole = F.array_join(F.transform("rest", lambda part, i: F.concat(
        part, F.coalesce(F.get("mentions", i)["new"], F.lit("")))), "")
    return joined.select(
        "document", F.coalesce(whole, F.col("document.text")).alias("text"),
        F.coalesce(F.size("mentions"), F.lit(0)).alias("n_replaced"))


def surrogate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs).select("document.doc_id", "text", "n_replaced")
