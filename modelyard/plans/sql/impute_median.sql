-- Lab-procedure counts with NULLs filled by the median of known values.
SELECT line_no, coalesce(num_lab_procedures::DOUBLE,
                         (SELECT quantile_cont(num_lab_procedures, 0.5) FROM encounters)) AS num_lab_procedures
FROM encounters
