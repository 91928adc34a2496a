-- uses: page_items
WITH first_deliveries AS (
    SELECT trim(item ->> 'id') AS release_id, repo_id, kind = 'tags' AS tag_only,
        replace(if(tag_only, item ->> 'name', item ->> 'tagName'), chr(0), '') AS tag_name,
        replace(CASE
            WHEN tag_only AND (item ->> '$.target.tagger') IS NULL THEN 'nobody'
            WHEN tag_only THEN coalesce(nullif(item ->> '$.target.tagger.name', ''), 'nobody') || '_'
                || coalesce(nullif(item ->> '$.target.tagger.email', ''), 'noemail')
            WHEN (item ->> 'author') IS NULL THEN 'No Author Available.'
            ELSE coalesce(nullif(item ->> '$.author.name', ''), 'nobody') || '_'
                || coalesce(nullif(item ->> '$.author.company', ''), 'nocompany')
        END, chr(0), '') AS author,
        timezone('UTC', if(tag_only, item ->> '$.target.tagger.date', item ->> 'createdAt')::TIMESTAMPTZ)
            AS created_at,
        timezone('UTC', if(tag_only, NULL, item ->> 'publishedAt')::TIMESTAMPTZ) AS published_at
    FROM page_items WHERE kind IN ('releases', 'tags') AND (item ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY release_id ORDER BY turn, position) = 1
)
SELECT *, row_number() OVER (
    PARTITION BY repo_id, tag_only ORDER BY if(tag_only, created_at, published_at) DESC NULLS LAST, release_id
) AS recency
FROM first_deliveries
