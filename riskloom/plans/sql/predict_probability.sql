SELECT row_id, margin, score AS probability FROM scored_silver
