"""DuckDB SQL that states what document jobs return, over tables named as the data files."""

# Each item's best documents. Terms are runs of letters, digits and characters beyond ASCII.
SEARCH_SQL = r"""
with terms as (
    select doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
), wanted as (
    select distinct item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
), lengths as (select doc_id, count(*) as n from terms group by doc_id),
total as (select count(*) as documents, sum(n)::bigint as length from lengths),
held as (select doc_id, term, count(*) as tf from terms where term in (select term from wanted) group by doc_id, term),
weights as (
    select term, floor(1000 * ln((2 * documents + 2)::double / (2 * df + 1)::double))::bigint as w
    from (select term, count(*) as df from held group by term), total
), scored as (
    select item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * documents) // length))))::bigint as score
    from wanted join held using (term) join weights using (term) join lengths using (doc_id), total
    group by item_id, doc_id
)
select item_id, (row_number() over best)::int as rank, doc_id, score
from scored where score > 0
window best as (partition by item_id order by score desc, doc_id)
qualify rank <= 50
"""
