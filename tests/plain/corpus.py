"""Reference implementations of the corpus jobs: keyword extraction, search and upserts."""

import math
import re
from collections import Counter
from itertools import combinations, product

from tests.plain import group_rows


def _words(text: str) -> list[str]:
    tokens = re.split("[ \t-\r]+", text)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return [token.strip("".join(map(chr, range(33)))) for token in tokens]


def _tokenize(text: str | None) -> list[str]:
    return list(filter(None, _words(text or "")))


class _TfidfScores:
    def __init__(self, files):
        self.counts = {
            name: Counter(_words(content)) for name, _, _, content, *_ in files
        }
        self.holders = Counter(
            word for counts in self.counts.values() for word in counts
        )
        self.vectors = {
            name: {
                w: n / counts.total() * math.log(len(self.counts) / self.holders[w])
                for w, n in counts.items()
            }
            for name, counts in self.counts.items()
        }


def _best(scores: dict, count: int, decimals: int):
    return enumerate(
        sorted(scores, key=lambda name: (-round(scores[name], decimals), name))[:count],
        start=1,
    )


def top_keywords(tables):
    for name, vector in _TfidfScores(tables.corpus_files).vectors.items():
        for rank, word in _best(
            {word: score for word, score in vector.items() if word and score > 0},
            10,
            12,
        ):
            yield name, rank, word, vector[word]


def top_documents_per_word(tables):
    scores = _TfidfScores(tables.corpus_files)
    for word, doc_freq in scores.holders.items():
        term_freqs = {
            name: counts[word] / counts.total()
            for name, counts in scores.counts.items()
            if word in counts
        }
        for rank, name in _best(term_freqs, 10, 20):
            yield word, rank, name, scores.vectors[name][word], doc_freq


def topic_keywords(tables):
    vectors = _TfidfScores(tables.corpus_files).vectors
    for topic, files in group_rows(
        (file for file in tables.corpus_files if file.topic is not None), "topic"
    ).items():
        entries = (
            entry
            for file in files
            for entry in vectors[file.file_name].items()
            if entry[0]
        )
        by_word = group_rows(entries, lambda entry: entry[0])
        means = {
            word: sum(score for _, score in word_entries) / len(files)
            for word, word_entries in by_word.items()
        }
        for rank, word in _best(means, 20, 12):
            yield topic, rank, word, means[word], len(by_word[word])


def ranked_search(tables):
    vectors = _TfidfScores(tables.corpus_files).vectors
    for request_id, text in tables.search_requests:
        term_scores = {
            name: [vector[term] for term in vector.keys() & _tokenize(text)]
            for name, vector in vectors.items()
        }
        for rank, name in _best(
            {name: sum(scores) for name, scores in term_scores.items() if scores}, 10, 9
        ):
            yield request_id, rank, name, sum(term_scores[name]), len(term_scores[name])


def _find_full_matches(tables, documents):
    """Yield (request ID, query terms, row, row tokens) for each row that contains all of a request's terms."""
    requests = [
        (request_id, _tokenize(text))
        for request_id, text in tables.search_requests
        if _tokenize(text)
    ]
    for (request_id, terms), (row, words) in product(
        requests, [(row, _tokenize(row.content)) for row in documents]
    ):
        if all(term in words for term in terms):
            yield request_id, terms, row, words


def boolean_search(tables):
    for request_id, terms, file, words in _find_full_matches(
        tables, tables.corpus_files
    ):
        yield request_id, file.file_name, sum(word in terms for word in words)


def phrase_search(tables):
    for request_id, phrase, file, words in _find_full_matches(
        tables, tables.corpus_files
    ):
        if starts := [
            idx + 1
            for idx in range(len(words))
            if words[idx : idx + len(phrase)] == phrase
        ]:
            yield request_id, file.file_name, len(starts), starts[0]


def stream_search_alerts(tables):
    for request_id, _, change, _ in _find_full_matches(tables, tables.corpus_changes):
        if change.kind == "put":
            yield request_id, change.change_id, change.file_name, change.changed_at


def similar_document_pairs(tables):
    vectors = _TfidfScores(tables.corpus_files).vectors
    norms = {name: math.hypot(*vector.values()) for name, vector in vectors.items()}
    for a, b in combinations(sorted(filter(norms.get, vectors)), 2):
        dot = sum(
            vectors[a][word] * vectors[b][word]
            for word in vectors[a].keys() & vectors[b].keys()
        )
        if round(cosine := dot / norms[a] / norms[b], 9) >= 0.8:
            yield a, b, cosine


def corpus_upsert(tables):
    existing = {file.file_name: file for file in tables.corpus_files}
    files = {name: (*file, None) for name, file in existing.items()}
    for change_id, name, kind, changed_at, content in sorted(
        tables.corpus_changes, key=lambda row: (row.changed_at, row[0])
    ):
        if name in existing and existing[name].modified_at > changed_at:
            continue
        if kind == "delete":
            files.pop(name, None)
        elif kind == "put" and content is not None:
            files[name] = (
                name,
                changed_at,
                existing[name].topic if name in existing else None,
                content,
                change_id,
            )
    return files.values()


def tfidf_incremental(tables):
    scores = _TfidfScores(corpus_upsert(tables))
    for name, vector in scores.vectors.items():
        for word, score in vector.items():
            yield name, word, scores.counts[name][word], scores.holders[word], score
