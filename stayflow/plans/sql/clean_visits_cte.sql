-- Clean visits in DuckDB SQL: an independent statement of the cleaning rules,
-- used by the tests to check the Spark cleaning job. Views: admission_lines.
WITH std AS (
  SELECT src_file, src_row, exported_at, regexp_replace(rm, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS rm, no_registrasi,
         regexp_replace(tglmasuk, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tgl_masuk_raw, regexp_replace(tglkeluar, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tgl_keluar_raw,
         regexp_replace(usia, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS usia_raw, regexp_replace(jenis_kelamin, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS jenis_kelamin,
         regexp_replace(kode_icd, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS kode_diagnosis, regexp_replace(diagnosa, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS diagnosa,
         regexp_replace(ruang, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ruang_perawatan, regexp_replace(jenis_perawatan, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS jenis_perawatan,
         regexp_replace(cara_datang, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cara_datang, regexp_replace(status_keluar, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS status_keluar
  FROM admission_lines
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(tgl_masuk_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(tgl_masuk_raw, 'T', ' '), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(tgl_masuk_raw, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(tgl_masuk_raw, '%d/%m/%Y %H:%M') END AS tgl_masuk, CASE WHEN regexp_full_match(tgl_keluar_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(tgl_keluar_raw, 'T', ' '), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(tgl_keluar_raw, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(tgl_keluar_raw, '%d/%m/%Y %H:%M') END AS tgl_keluar
  FROM std
), stays AS (
  SELECT *, CAST(floor((epoch_us(tgl_keluar) - epoch_us(tgl_masuk)) / 86400000000.0) AS INTEGER) AS los,
         coalesce(contains(lower(status_keluar), 'atas persetujuan medis'), false) AS status_ok
  FROM timed
), flagged AS (
  SELECT *, status_ok AND coalesce(los BETWEEN 0 AND 19, false) AS stay_ok FROM stays
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY no_registrasi, stay_ok ORDER BY exported_at, src_file, src_row) AS rn
  FROM flagged
), aged AS (
  SELECT *, stay_ok AND rn = 1 AS kept,
         CASE WHEN regexp_extract(usia_raw, '(?i)([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*th', 1) <> '' OR regexp_extract(usia_raw, '(?i)([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*bl', 1) <> '' OR regexp_extract(usia_raw, '(?i)([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*hr', 1) <> ''
              THEN round(coalesce(TRY_CAST(nullif(regexp_extract(usia_raw, '(?i)([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*th', 1), '') AS DOUBLE), 0)
                         + coalesce(TRY_CAST(nullif(regexp_extract(usia_raw, '(?i)([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*bl', 1), '') AS DOUBLE), 0) / 12.0
                         + coalesce(TRY_CAST(nullif(regexp_extract(usia_raw, '(?i)([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*hr', 1), '') AS DOUBLE), 0) / 365.0, 4)
              WHEN regexp_full_match(usia_raw, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN TRY_CAST(usia_raw AS DOUBLE) END AS age
  FROM ranked
), staged AS (
  SELECT *, kept AND ruang_perawatan IS NOT NULL AND jenis_perawatan IS NOT NULL AND cara_datang IS NOT NULL AS missing_ok
  FROM aged
), lines AS (
  SELECT *, missing_ok AND age IS NOT NULL AS age_ok,
         CASE WHEN NOT status_ok THEN 'status' WHEN NOT stay_ok THEN 'stay_range' WHEN NOT kept THEN 'dedup'
              WHEN NOT missing_ok THEN 'missing' WHEN age IS NULL THEN 'age' END AS stage
  FROM staged
), clean_visits AS (
  SELECT rm, no_registrasi, tgl_masuk, age AS usia, jenis_kelamin, kode_diagnosis, diagnosa,
         nullif(upper(substr(kode_diagnosis, 1, 1)), '') AS bab_diagnosis,
         ruang_perawatan, jenis_perawatan, cara_datang,
         ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(tgl_masuk)] AS hari_masuk,
         los, CASE WHEN los <= 2 THEN 0 WHEN los <= 5 THEN 1 ELSE 2 END AS los_kategori
  FROM lines WHERE age_ok
)
