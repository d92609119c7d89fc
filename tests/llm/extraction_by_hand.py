"""Pure-Python reference implementation of template removal for one host without semantic markup."""

from collections import Counter, defaultdict

from candlemill.llm.html_blocks import parse_blocks

DEPTH = 8


def get_token_runs(block):
    """Return each token n-gram in a block, with the word positions it covers."""
    slot, words = block
    tokens = [slot, *words, slot, *[slot] * (DEPTH - len(words) - 2)]
    starts = range(len(tokens) - DEPTH + 1)
    return [(tuple(tokens[i : i + DEPTH]), range(i - 1, i - 1 + DEPTH)) for i in starts]


def length_of(blocks):
    return sum(len(words) for _, words in blocks)


def get_article_words(page, article_slots):
    return max(
        (words for slot, words in page if slot in article_slots), key=len, default=None
    )


def find_article_slots(pages):
    scores = Counter()
    for slot in {slot for page in pages for slot, _ in page}:
        blocks_per_page = [
            [block for block in page if block[0] == slot] for page in pages
        ]
        scores[slot] = length_of(set().union(*blocks_per_page)) - max(
            map(length_of, blocks_per_page)
        )
    return {
        slot for slot, score in (+scores).items() if score >= 0.2 * (+scores).total()
    }


def find_template_slots(pages, article_slots):
    ngrams = defaultdict(lambda: defaultdict(list))
    prefixes = defaultdict(lambda: defaultdict(list))
    for page in pages:
        article_blocks = [b for b in page if b[0] in article_slots]
        article = get_article_words(page, article_slots)
        for slot, words in page if length_of(article_blocks) >= 20 else []:
            prefixes[slot][words[:2]].append(article)
            for ngram, _ in get_token_runs((slot, words)):
                ngrams[slot][ngram].append(article)

    def count_repeats(articles_by_text):
        groups = articles_by_text.values()
        return [len(group) for group in groups if len(set(group)) > 1] or [0], sum(
            map(len, groups)
        )

    def is_template(slot):
        (ngram_counts, n_ngrams), (prefix_counts, n_blocks) = count_repeats(
            ngrams[slot]
        ), count_repeats(prefixes[slot])
        return sum(ngram_counts) > n_ngrams / 2 or max(prefix_counts) >= max(
            0.8 * n_blocks, 4
        )

    return set(filter(is_template, ngrams.keys() - article_slots))


def notices(pages, article_slots):
    articles_by_block = defaultdict(set)
    for page in pages:
        for block in (block for block in page if len(block[1]) >= DEPTH):
            articles_by_block[block].add(get_article_words(page, article_slots))
    return {
        block
        for block, articles in articles_by_block.items()
        if len(articles) >= max(len(pages) / 2, 4)
    }


def extract_main_texts(site):
    """Yield the main text of each of a host's pages, given as (section, markup) pairs."""
    pages = [
        [(b.slot, tuple(b.text.split())) for b in parse_blocks(page)]
        for _, page in site
    ]
    article_slots = find_article_slots(pages)
    template_slots = find_template_slots(pages, article_slots)
    page_counts = Counter(
        g
        for page in pages
        for g in {g for block in page for g, _ in get_token_runs(block)}
    )
    sitewide = {
        ngram for ngram, n in page_counts.items() if n >= max(0.8 * len(pages), 4)
    }
    for (section, _), page in zip(site, pages):
        section_notices = notices(
            [p for p, (name, _) in zip(pages, site) if name == section], article_slots
        )
        words = []
        for block in (block for block in page if block[0] not in template_slots):
            positions = set(range(len(block[1])))
            covered = positions & {
                i
                for ngram, span in get_token_runs(block)
                if ngram in sitewide
                for i in span
            }
            is_boilerplate = block in section_notices or len(covered) > 0.8 * len(
                positions
            )
            words += [
                (word, is_boilerplate or i in covered)
                for i, word in enumerate(block[1])
            ]
        is_original = 3 * sum(is_common for _, is_common in words) < len(words)
        yield " ".join(
            word for word, is_common in words if not (is_common and is_original)
        )
