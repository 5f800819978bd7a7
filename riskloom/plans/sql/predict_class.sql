SELECT row_id, (score > 0.5)::INT AS prediction_isfraud FROM scored_silver
