SELECT tp, fp, fn, f2 AS f_beta FROM production_quality WHERE data_set = 'history'
