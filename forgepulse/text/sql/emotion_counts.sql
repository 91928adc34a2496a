SELECT msg_id,
    len([w FOR w IN words IF w IN ('angry', 'hate', 'awful')]) AS anger,
    len([w FOR w IN words IF w IN ('hope', 'soon')]) AS anticipation,
    len([w FOR w IN words IF w IN ('ugly', 'messy', 'awful')]) AS disgust,
    len([w FOR w IN words IF w IN ('afraid', 'risky')]) AS fear,
    len([w FOR w IN words IF w IN ('happy', 'glad', 'love')]) AS joy,
    len([w FOR w IN words IF w IN ('awful', 'broken', 'hate', 'terrible', 'useless')]) AS negative,
    len([w FOR w IN words IF w IN ('great', 'helpful', 'love', 'excellent')]) AS positive,
    len([w FOR w IN words IF w IN ('sad', 'painful')]) AS sadness,
    len([w FOR w IN words IF w IN ('wow', 'unexpected')]) AS surprise,
    len([w FOR w IN words IF w IN ('trust', 'reliable', 'solid')]) AS trust
FROM (SELECT msg_id, [lower(w) FOR w IN regexp_extract_all(coalesce(msg_text, ''), '[A-Za-z]+')] AS words FROM messages)
