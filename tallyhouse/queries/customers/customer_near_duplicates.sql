-- uses: chosen_customers
WITH people AS (
    SELECT customer_id, string_split(lower(trim(name, ' ')), '') AS letters,
           lower(trim(city, ' ')) AS city
    FROM chosen_customers
    WHERE trim(name, ' ') <> '' AND trim(city, ' ') <> ''
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.city,
           a.letters AS first, b.letters AS second,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM people a
    JOIN people b
      ON b.city = a.city AND a.customer_id < b.customer_id
          AND abs(len(a.letters) - len(b.letters)) <= 2
), measured AS (
    -- DuckDB measures edits in bytes, so each pair is first respelt in one-byte characters.
    SELECT customer_id_a, customer_id_b, city,
           levenshtein(
               array_to_string(
                   list_transform(first, lambda letter: chr(list_position(alphabet, letter))), ''
               ),
               array_to_string(
                   list_transform(second, lambda letter: chr(list_position(alphabet, letter))), ''
               )
           )::INT AS distance
    FROM pairs
)
SELECT * FROM measured WHERE distance <= 2
