"""Reference DuckDB SQL for the parts of the queries that SQL can express. Tests compare query results against these."""

# Expected text metrics and ``base_failed`` flag from ``quality_verdicts``.
TEXT_MEASURES_SQL = r"""
with texts as (
    select doc_id, coalesce(text, '') as text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), windows as (
    select doc_id, start
    from (
        select doc_id, generate_subscripts(words, 1) as start,
               unnest(words) as one, unnest(words[2:]) as two, unnest(words[3:]) as three
        from texts
    )
    where three is not null
    qualify count(*) over (partition by doc_id, one, two, three) > 1
), repeats as (
    select doc_id, count(distinct place) as n
    from (select doc_id, unnest(range(start, start + 3)) as place from windows)
    group by doc_id
), lined as (
    select *, [line for line in string_split(text, chr(10)) if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from texts
)
select
    doc_id,
    len(words) as n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(repeats.n, 0) as n_repeat_words,
    n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from lined left join repeats using (doc_id)
"""

# Expected result of ``url_verdicts`` for pages without aliases.
RULE_VERDICTS_SQL = """
with rules(action, rule_host, rule_path) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts as (
    select
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, host, path, rule_host || rule_path as rule, coalesce(action, 'allow') as verdict
from parts left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
qualify row_number() over (partition by page_id order by length(rule) desc) = 1
"""

# Expected result of ``near_duplicates``, from the Jaccard similarity of every document pair that shares a shingle.
NEAR_DUPLICATES_SQL = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') for i in range(1, greatest(len(words) - 1, 2))]) as shingle
    from worded where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n from worded left join shingles using (doc_id) group by doc_id
), shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as n
    from shingles a join shingles b using (shingle)
    group by all
), links as (
    select one, other from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reached(doc_id, other) as (
    select doc_id, doc_id from worded
    union
    select reached.doc_id, links.other from reached join links on links.one = reached.other
)
select doc_id, n as n_shingles, min(other) as component_id, doc_id = min(other) as kept
from reached join sizes using (doc_id)
group by doc_id, n
"""
