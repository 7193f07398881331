"""Part-of-speech tags by a hidden Markov model for each language, learned from untagged texts.

A dictionary of closed-class words and of endings says which tags a word can have.  Expectation-
maximisation learns, within these limits, which tag follows which and which tags the other words take.
Since a word with one possible tag separates what comes before it from what comes after, texts fall into
short runs of ambiguous words, which are learned and decoded side by side as arrays.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A word (letters, marks, digits, inner apostrophes and hyphens) or a single other character.
TOKEN = r"[\p{L}\p{M}\p{N}]+(?:['’\-][\p{L}\p{M}\p{N}]+)*|[^\s\p{L}\p{M}\p{N}]"

# Common and proper noun, verb, adjective, adverb, determiner (possessives too), pronoun, preposition or
# subordinating conjunction, coordinating conjunction, number, end of a sentence, other sign.
TAGS = ["NN", "NNP", "VB", "JJ", "RB", "DT", "PRP", "IN", "CC", "CD", ".", "SYM"]

# Closed-class words by the tags that they can have.
WORDS = {
    "en": {
        "DT": "the a an every no my your our their its another",
        "DT PRP": "this that these those his her some any all both each",
        "PRP": "i you he she it we they me him us them who what himself herself itself themselves",
        "IN": "of in at by for with from into during between against among without through since until because if "
              "although while about under near than as",
        "IN RB": "on over up off down out before after to behind",
        "CC": "and or but nor",
        "VB": "is are was were be been am being have has had do does did will would can could may might must shall should",
        "RB": "not very too also never always often again here now then soon only just there when where why how",
        "JJ": "many much few other such same own",
        "CD": "one two three four five six seven eight nine ten",
    },
    "de": {
        "DT": "ein eine einen einem einer eines kein keine mein meine dein sein seine seinen ihre ihren unser unsere jeder jede jedes",
        "DT PRP": "der die das den dem des dieser diese dieses ihr",
        "PRP": "ich du er sie es wir mich dich ihn uns euch mir dir ihm ihnen sich man wer was",
        "IN": "in im an am auf aus bei beim mit nach von vom zu zum zur für durch gegen ohne um über unter vor zwischen "
              "hinter neben seit weil dass wenn ob als während",
        "CC": "und oder aber sondern denn",
        "VB": "ist sind war waren bin bist sein hat haben hatte hatten wird werden wurde wurden kann können muss müssen will soll darf",
        "RB": "nicht sehr auch nie immer oft wieder hier jetzt dann bald nur noch schon dort wo wie warum heute gestern",
        "CD": "zwei drei vier fünf sechs sieben acht neun zehn",
    },
    "fr": {
        "DT": "un une des du au aux mon ma mes ton ta tes son sa ses notre nos votre vos leurs ce cet cette ces chaque",
        "DT PRP": "le la les l' leur",
        "PRP": "je tu il elle on nous vous ils elles me te se lui qui moi toi eux",
        "IN": "de d' à dans en par pour sur sous avec sans vers chez entre depuis pendant contre que si quand comme parce",
        "CC": "et ou mais ni car donc",
        "VB": "est sont était étaient suis es être a ai as avons ont avait avaient fait peut peuvent doit doivent va vont",
        "RB": "ne pas n' très aussi jamais toujours souvent ici là maintenant alors bientôt encore déjà où plus moins bien",
        "CD": "deux trois quatre cinq six sept huit neuf dix",
    },
    "es": {
        "DT": "el un una unos unas mi mis tu tus su sus nuestro nuestra este esta estos estas ese esa cada al del",
        "DT PRP": "la los las lo",
        "PRP": "yo tú él ella nosotros ellos ellas me te se le les nos quien",
        "IN": "de a en por para con sin sobre bajo hacia desde hasta entre contra según que si cuando como porque",
        "CC": "y e o u pero ni sino",
        "VB": "es son era eran fue fueron soy ser está están estaba ha han había he hay hace puede pueden debe va van",
        "RB": "no muy también nunca siempre aquí allí ahora entonces pronto ya todavía más menos bien donde",
        "CD": "dos tres cuatro cinco seis siete ocho nueve diez",
    },
}

# Endings of other words by the tags that they can have; the longest that fits counts.
ENDINGS = {
    "en": {"NN": "tion sion ment ness ity ship ism", "JJ": "ous ful able ible ive less", "RB": "ly", "JJ VB": "ed", "JJ NN VB": "ing"},
    "de": {"JJ": "lich liche lichen ig ige igen isch ische ischen los bar", "VB": "ieren", "JJ VB": "end te ten"},
    "fr": {"NN": "tion sion ité isme ance ence", "NN RB": "ment", "JJ": "eux euse ique able ible if ive", "VB": "ait aient ent ez"},
    "es": {"NN": "ción sión dad miento ismo", "RB": "mente", "JJ": "oso osa able ible ico ica ivo iva", "VB": "ar aba aban aron ó"},
}

# Tags that often follow each other, as a start for learning: in all languages, and in each.
FOLLOW = ["DT NN", "DT JJ", "PRP VB", "NN VB", "NNP VB", "NNP NNP", "VB DT", "VB IN", "VB RB", "VB JJ", "IN DT", "IN NNP", "RB VB",
          "RB JJ", "CC DT", "CC NN", "NN IN", "NN CC", "CD NN", "NN .", "JJ .", ". DT", ". PRP", ". NNP"]
FOLLOW_IN = {"en": ["JJ NN", "IN NN"], "de": ["JJ NN"], "fr": ["NN JJ", "IN NN"], "es": ["NN JJ", "IN NN"]}

TEXTS = 400  # of each language that its model is fitted to
ROUNDS = 8  # of expectation-maximisation
TOKENS = 1 << 18  # decoded at once, or one longer text
BUCKETS = 1024  # for endings or dictionary words with equal tags
PRIOR = 20.0  # weight of the start, in occurrences of each tag

BIT = {tag: 1 << i for i, tag in enumerate(TAGS)}
SIGN, STOP = BIT["SYM"] * BUCKETS, BIT["."] * BUCKETS
OPEN = BIT["NN"] | BIT["VB"] | BIT["JJ"] | BIT["RB"]


def _masks(lists: dict[str, str]) -> dict[str, int]:
    return {word: sum(BIT[t] for t in tags.split()) for tags, words in lists.items() for word in words.split()}


DICTIONARY = {lang: _masks(lists) for lang, lists in WORDS.items()}
ENDING = {lang: _masks(lists) for lang, lists in ENDINGS.items()}


def observe(word: str, lang: str, first: bool) -> int:
    """What the model sees of a word: the set of its possible tags, as bits, times ``BUCKETS``, and a bucket.

    ``first`` says whether a sentence begins with it, where a capital letter tells nothing.
    """
    lower = word.lower()
    if not word[0].isalnum():
        return STOP if word in ".!?…" else SIGN
    if lower in DICTIONARY[lang]:
        return DICTIONARY[lang][lower] * BUCKETS + zlib.crc32(lower.encode()) % BUCKETS
    if not any(map(str.isalpha, word)):
        return BIT["CD"] * BUCKETS
    tags = next((ENDING[lang][lower[-n:]] for n in range(min(6, len(lower)), 0, -1) if lower[-n:] in ENDING[lang]), OPEN)
    if word[0].isupper():
        unclear = first or (len(word) > 1 and word.isupper())
        tags = tags | BIT["NNP"] if unclear else BIT["NNP"] | BIT["NN"] * (lang == "de")
    elif lang == "de":
        tags = tags & ~BIT["NN"] or OPEN & ~BIT["NN"]
    return tags * BUCKETS + zlib.crc32(lower[-3:].encode()) % BUCKETS


def observations(tokens: pa.ListArray, lang: str) -> np.ndarray:
    """What the model sees of all texts in a row, with the end of a sentence behind each text.

    Every distinct word is looked at once.
    """
    words = tokens.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    if not distinct:
        return np.full(len(tokens), STOP, np.int64)
    inside = [observe(w, lang, False) for w in distinct]
    first = [observe(w, lang, True) if w[0].isupper() else kind for w, kind in zip(distinct, inside)]
    kinds = np.array([inside, first], np.int64)
    at = words.indices.to_numpy()
    ends = np.cumsum(tokens.value_lengths().to_numpy())
    seen = np.insert(kinds[0, at], ends, STOP)
    starts = np.r_[True, seen[:-1] == STOP]
    return np.where(starts, np.insert(kinds[1, at], ends, STOP), seen)


def ambiguous_runs(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where maximal runs of words with several tags start, longest first, and how many have more than 0, 1, 2 ... words."""
    tags = seen // BUCKETS
    unclear = np.r_[False, (tags & (tags - 1)) > 0, False]
    edges = np.flatnonzero(unclear[1:] != unclear[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    order = np.argsort(-sizes, kind="stable")
    return starts[order], len(sizes) - np.cumsum(np.bincount(sizes, minlength=1))[:-1]


def _allowed(seen: np.ndarray) -> np.ndarray:
    return (seen[:, None] // BUCKETS >> np.arange(len(TAGS)) & 1).astype(np.float64)


def _clear_tags(seen: np.ndarray) -> np.ndarray:
    """The number of each word's tag where it has only one."""
    return np.log2(seen // BUCKETS).astype(int)


def _ends(starts: np.ndarray, active: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tags before and behind runs; a text starts as if after the end of a sentence."""
    sizes = np.searchsorted(-active, -np.arange(len(starts)), "left")
    tag = _clear_tags(seen)
    return np.where(starts > 0, tag[starts - 1], TAGS.index(".")), tag[starts + sizes]


def fit(seen: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of the next tag, the distinct observations and how likely each is under each tag."""
    start = np.ones((len(TAGS), len(TAGS)))
    for pair in FOLLOW + FOLLOW_IN[lang]:
        one, other = pair.split()
        start[TAGS.index(one), TAGS.index(other)] += 8
    start /= start.sum(axis=1, keepdims=True)
    kinds, which = np.unique(seen, return_inverse=True)
    share = _allowed(kinds)
    share /= share.sum(axis=1, keepdims=True)
    clear = np.flatnonzero(np.bitwise_count(seen // BUCKETS) == 1)
    tag, pairs = _clear_tags(seen), np.zeros_like(start)
    beside = clear[:-1][np.diff(clear) == 1]
    np.add.at(pairs, (tag[beside], tag[beside + 1]), 1)
    starts, active = ambiguous_runs(seen)
    before, behind = _ends(starts, active, seen)
    follow, emit, state = start, share * np.bincount(which)[:, None] + 0.1 * share, _allowed(seen)
    for _ in range(ROUNDS):
        likely, moves = _shares(emit), pairs + PRIOR * start
        forward, ahead = [], follow[before]
        for i, n in enumerate(active):
            forward.append(_normal((forward[-1][:n] @ follow if i else ahead) * likely[which[starts[:n] + i]]))
        back = follow[:, behind].T.copy()
        for i in range(len(active) - 1, -1, -1):
            n, last = active[i], active[i + 1] if i + 1 < len(active) else 0  # runs from last to n end here
            at = starts[:n] + i
            state[at] = _normal(forward[i] * back[:n])
            np.add.at(moves.T, behind[last:n], state[at[last:]])
            ahead = likely[which[at]] * back[:n]
            if i:
                total = ((forward[i - 1][:n] @ follow) * ahead).sum(axis=1, keepdims=True)
                moves += follow * (forward[i - 1][:n].T @ (ahead / total))
                back[:n] = _normal(ahead @ follow.T)
            else:
                np.add.at(moves, before, _normal(follow[before] * ahead))
        follow = moves / moves.sum(axis=1, keepdims=True)
        emit = 0.1 * share + np.stack([np.bincount(which, s, len(kinds)) for s in state.T], axis=1)
    return follow, kinds, _shares(emit)


def _shares(emit: np.ndarray) -> np.ndarray:
    """Each column as parts of its sum; tags that no word can have stay without any."""
    return emit / np.maximum(emit.sum(axis=0), 1e-300)


def _normal(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def decode(seen: np.ndarray, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The number of each word's tag in the likeliest sequence of tags."""
    follow, kinds, likely = model
    mine, which = np.unique(seen, return_inverse=True)
    at = np.searchsorted(kinds, mine).clip(max=len(kinds) - 1)
    with np.errstate(divide="ignore"):
        follow, emit = np.log(follow), np.log(np.where((kinds[at] == mine)[:, None], likely[at], _allowed(mine)))
    found = _clear_tags(seen)
    starts, active = ambiguous_runs(seen)
    before, behind = _ends(starts, active, seen)
    score, came = follow[before] + emit[which[starts]], []
    for i, n in enumerate(active[1:], 1):
        ways = score[:n, :, None] + follow
        came.append(ways.argmax(axis=1))
        score[:n] = ways.max(axis=1) + emit[which[starts[:n] + i]]
    tag = (score + follow[:, behind].T).argmax(axis=1)
    for i in range(len(active) - 1, -1, -1):
        n = active[i]
        found[starts[:n] + i] = tag[:n]
        if i:
            tag[:n] = came[i - 1][np.arange(n), tag[:n]]
    return found


def _tokenised(texts: DataFrame, key: str, text: str, lang: str) -> DataFrame:
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), 0)
    known = F.when(F.col(lang).isin(list(WORDS)), F.col(lang))
    return texts.select(F.col(key).alias("key"), tokens.alias("tokens"), known.alias("lang"))


def _guess(tokens: list[str]) -> str:
    """The language whose closed-class words are most frequent among ``tokens``."""
    lower = [t.lower() for t in tokens]
    return max(DICTIONARY, key=lambda lang: sum(t in DICTIONARY[lang] for t in lower))


def fit_languages(texts: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  limit: int = TEXTS) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A model for each language of ``WORDS``, fitted to at most ``limit`` whole texts of it, chosen by hash.

    Languages are learned in parallel; one without texts has the start that all share.
    """
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    some = (texts.where(F.col(lang).isin(list(WORDS)) & (F.length(text) > 0)).select(F.col(key).alias("key"), text, lang)
            .withColumnsRenamed({text: "text", lang: "lang"})
            .withColumn("place", F.row_number().over(chosen)).where(F.col("place") <= limit))

    def learned(rows: pa.Table) -> pa.Table:
        lang = rows.column("lang")[0].as_py()
        follow, kinds, likely = fit(observations(rows.column("tokens").combine_chunks(), lang), lang)
        return pa.table({"lang": [lang], "follow": [follow.ravel()], "kinds": [kinds], "likely": [likely.ravel()]})

    found = (_tokenised(some, "key", "text", "lang").groupBy("lang")
             .applyInArrow(learned, "lang string, follow array<double>, kinds array<bigint>, likely array<double>").collect())
    models = {lang: fit(np.array([STOP]), lang) for lang in WORDS}
    return models | {r.lang: (np.reshape(r.follow, (-1, len(TAGS))), np.array(r.kinds), np.reshape(r.likely, (-1, len(TAGS)))) for r in found}


def tag(texts: DataFrame, models: dict, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per token of each whole text: ``key``, ``index`` from 0, ``word`` and ``tag``.

    A text in none of the models' languages, or that names none, is tagged in the language whose
    closed-class words it has most of.  A null text has no tokens.
    """
    sent = texts.sparkSession.sparkContext.broadcast(models)
    names = pa.array(TAGS)

    def slices(batches):
        for batch in batches:
            part = np.cumsum(batch.column("tokens").value_lengths().to_numpy()) // TOKENS
            for at in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(part)) + 1):
                yield batch.slice(at[0] if len(at) else 0, len(at))

    def tagged(batches):
        for batch in slices(batches):
            langs = batch.column("lang").to_pylist()
            unnamed = [i for i, known in enumerate(langs) if known is None]
            for i, tokens in zip(unnamed, batch.column("tokens").take(pa.array(unnamed, pa.int64())).to_pylist()):
                langs[i] = _guess(tokens)
            for lang in sorted(set(langs)):
                rows = batch.take(pa.array([i for i, known in enumerate(langs) if known == lang]))
                tokens = rows.column("tokens")
                sizes = tokens.value_lengths().to_numpy()
                found = decode(observations(tokens, lang), sent.value[lang])
                found = np.delete(found, np.cumsum(sizes + 1) - 1)
                index = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pc.list_parent_indices(tokens)), pa.array(index, pa.int32()), tokens.flatten(),
                     names.take(pa.array(found))], names=[key, "index", "word", "tag"])

    kind = texts.schema[key].dataType.simpleString()
    return _tokenised(texts, key, text, lang).mapInArrow(tagged, f"`{key}` {kind}, index int, word string, tag string")
