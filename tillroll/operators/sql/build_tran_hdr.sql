SELECT * FROM hdr
