SELECT unnest(['2016-01-01', '2016-08-10', '2016-11-25', '2016-12-25'])::DATE AS holiday
