"""DuckDB SQL for the CRUD and pagination queries on authors and books."""

BOOKS_PER_AUTHOR = """
SELECT author_id, name,
       coalesce(list(struct_pack(book_id, title) ORDER BY list_pos NULLS LAST, book_id)
                FILTER (book_id IS NOT NULL), []) AS books,
       count(book_id) AS book_count
FROM authors LEFT JOIN books USING (author_id) GROUP BY ALL
"""

PAGINATED_BOOKS = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY list_pos NULLS LAST, book_id) AS place,
           count(*) OVER (PARTITION BY author_id) AS book_count
    FROM books)
SELECT author_id, (place + 9) // 10 AS page_no, list(struct_pack(book_id, title) ORDER BY place) AS books, book_count
FROM placed GROUP BY ALL
"""

PAGINATED_AUTHORS = """
SELECT row_number() OVER (ORDER BY name, author_id) AS row_no, author_id, name, count(*) OVER () AS author_count
FROM authors QUALIFY row_no BETWEEN 21 AND 120
"""

CREATED_AUTHORS = """
WITH wanted AS (
    SELECT DISTINCT request_id, new_text AS name FROM edit_requests WHERE resource = 'author' AND verb = 'create'),
checked AS (
    SELECT *, CASE WHEN coalesce(name, '') = '' THEN 'nullable'
                   WHEN name IN (SELECT name FROM authors) OR request_id > min(request_id) OVER (PARTITION BY name)
                   THEN 'unique' END AS error
    FROM wanted)
SELECT request_id, name, error IS NULL AS accepted, error,
       if(error IS NULL, (SELECT coalesce(max(author_id), 0) FROM authors)
                         + row_number() OVER (PARTITION BY error ORDER BY request_id), NULL) AS author_id
FROM checked
"""

CREATED_BOOKS = """
WITH checked AS (
    SELECT DISTINCT request_id, author_id, new_text AS title,
           if(author_id IN (SELECT author_id FROM authors), [], ['author'])
           || if(new_text <> '', [], ['title']) AS errors
    FROM edit_requests WHERE resource = 'book' AND verb = 'create')
SELECT *, len(errors)::INT AS error_count,
       if(len(errors) = 0, (SELECT coalesce(max(book_id), 0) FROM books)
                           + row_number() OVER (PARTITION BY errors ORDER BY request_id), NULL) AS book_id
FROM checked
"""

UPDATED_BOOKS = """
SELECT b.book_id, b.author_id, list_pos, coalesce(arg_max(new_text, request_id), title) AS title,
       count(DISTINCT request_id) AS n_updates
FROM books b LEFT JOIN edit_requests r
  ON r.book_id = b.book_id AND resource = 'book' AND verb = 'update' AND new_text <> ''
GROUP BY b.book_id, b.author_id, list_pos, b.title
"""

RECORDS_AFTER_DELETES = """
WITH deletes AS (SELECT * FROM edit_requests WHERE verb = 'delete'),
gone AS (SELECT author_id FROM authors SEMI JOIN (FROM deletes WHERE resource = 'author') USING (author_id))
SELECT 'author' AS resource, author_id AS record_id, NULL::BIGINT AS owner_id, name AS label
FROM authors ANTI JOIN gone USING (author_id)
UNION ALL
SELECT 'book', book_id, author_id, title
FROM books ANTI JOIN gone USING (author_id) ANTI JOIN (FROM deletes WHERE resource = 'book') USING (book_id)
"""
