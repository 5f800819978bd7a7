SELECT tp, fn, recall FROM production_quality WHERE data_set = 'history'
