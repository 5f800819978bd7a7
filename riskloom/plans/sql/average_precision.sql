SELECT average_precision FROM production_quality WHERE data_set = 'history'
