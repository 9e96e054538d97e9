-- uses: merge_exact_names
-- Each distinct name with its order and its position.
SELECT jurisdiction, clean_name, first_row_id,
       coalesce(list_sum([unicode(clean_name[i + 1]) - 31 FOR i IN range(length(clean_name))]), 0)::BIGINT AS position
FROM merge_exact_names
