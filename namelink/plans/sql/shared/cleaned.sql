trim(lower(regexp_replace(
    regexp_replace(regexp_replace(coalesce($1, ''), '\p{Nd}', '', 'g'), '[^\p{L}\p{N}_]+', ' ', 'g'),
    -- A capital sigma that ends a word becomes the final sigma, which lower() does not know.
    '([\p{Lu}\p{Ll}\p{Lt}])Σ([^\p{Lu}\p{Ll}\p{Lt}]|$)', '\1ς\2', 'g'
)), ' ')
