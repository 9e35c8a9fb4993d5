"""Licence detection rules, written as regular expressions over normalised text.

Normalised text is lower-case words separated by single spaces, with no punctuation, so
``Apache-2.0`` becomes ``apache 2 0``. Each line below holds a label and a pattern. The word in
angle brackets is the rule's keyword, which every match must contain; ``license`` also matches
``licence``. If two rules of the same kind match the same span, the earlier one takes precedence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import IntEnum


class RuleKind(IntEnum):
    """The type of evidence a rule detects. Higher values take precedence when matches overlap."""

    MENTION = 0
    NAME = 1
    WORDING = 2
    TAG = 3
    DENIAL = 4


# Confidence that a document declares its licence terms, given a match of each kind.
CONFIDENCE = {
    RuleKind.MENTION: 0.4,
    RuleKind.NAME: 0.8,
    RuleKind.WORDING: 0.95,
    RuleKind.TAG: 1.0,
    RuleKind.DENIAL: 0.0,
}


@dataclass(frozen=True)
class LicenseRule:
    """A licence pattern that is evaluated only on documents containing the word ``keyword``."""

    label: str
    kind: RuleKind
    keyword: str
    pattern: str

    @classmethod
    def phrase(cls, label: str, phrase: str, keyword: str) -> LicenseRule:
        """Create a rule that matches a normalised phrase literally."""
        return cls(
            label, RuleKind.NAME, keyword, " ".join(map(re.escape, phrase.split()))
        )


def parse_rules(kind: RuleKind, table: str) -> tuple[LicenseRule, ...]:
    """Parse a rule table in the format described in the module docstring."""
    rules = []
    for line in table.strip().splitlines():
        label, template = line.split(maxsplit=1)
        prefix, keyword, suffix = re.split("[<>]", template)
        pattern = re.sub(r"\blicense", "licen[cs]e", f"{prefix}{keyword}{suffix}")
        rules.append(
            LicenseRule(label, kind, keyword, pattern.replace("{v}", "(version |v ?)?"))
        )
    return tuple(rules)


# Statements that a licence does not apply. They emit no label and suppress overlapping matches.
_DENIALS = r"""
denied  (not|never|no longer) (licensed|released|distributed|available) under (the |an )?<mit>
denied  (not|never|no longer) (licensed|released|distributed|available) under (the |an )?<apache>
denied  (not|never|no longer) (licensed|released|distributed|available) under (the |a )?<gnu>
denied  (not|never|no longer) (licensed|released|distributed|available) under (the |a )?<gpl>
denied  (not|never|no longer) (licensed|released|distributed|available) under (the |a )?<bsd>
denied  (not|never|no longer) (licensed|released|distributed|available) under (the |a )?<cc>
denied  (not|never|no longer) (licensed|released|available) under (the |a )?creative <commons>
denied  (not|never|no longer) (yet )?in the public <domain>
"""

# Machine-readable SPDX tags and licence URLs.
_TAGS = r"""
mit-0         <spdx> license identifier mit 0
mit           <spdx> license identifier mit
apache-2      <spdx> license identifier apache 2 0
apache-1.1    <spdx> license identifier apache 1 1
gpl-2         <spdx> license identifier gpl 2 0( only| or later)?
gpl-3         <spdx> license identifier gpl 3 0( only| or later)?
lgpl-2        <spdx> license identifier lgpl 2 0( only| or later)?
lgpl-2.1      <spdx> license identifier lgpl 2 1( only| or later)?
lgpl-3        <spdx> license identifier lgpl 3 0( only| or later)?
agpl-3        <spdx> license identifier agpl 3 0( only| or later)?
bsd-2-clause  <spdx> license identifier bsd 2 clause
bsd-3-clause  <spdx> license identifier bsd 3 clause
bsd-4-clause  <spdx> license identifier bsd 4 clause
0bsd          <spdx> license identifier 0bsd
isc           <spdx> license identifier isc
mpl-2         <spdx> license identifier mpl 2 0
epl-1         <spdx> license identifier epl 1 0
epl-2         <spdx> license identifier epl 2 0
boost-1       <spdx> license identifier bsl 1 0
zlib          <spdx> license identifier zlib
unlicense     <spdx> license identifier unlicense
cc0           <spdx> license identifier cc0 1 0
apache-2      <apache> org licenses license 2 0
mit           <opensource> org licenses? mit
isc           <opensource> org licenses? isc
bsd-2-clause  <opensource> org licenses? bsd 2 clause
bsd-3-clause  <opensource> org licenses? bsd 3 clause
gpl-2         <gnu> org licenses (old licenses )?gpl 2 0
gpl-3         <gnu> org licenses gpl 3 0
lgpl-2.1      <gnu> org licenses (old licenses )?lgpl 2 1
lgpl-3        <gnu> org licenses lgpl 3 0
agpl-3        <gnu> org licenses agpl( 3 0)?
gfdl          <gnu> org (licenses|copyleft) fdl
mpl-2         <mozilla> org (en us )?mpl 2 0
epl-1         <eclipse> org legal epl v10
epl-2         <eclipse> org legal epl (2 0|v20)
boost-1       <boost> org license 1 0
ofl           scripts <sil> org ofl
cc-by-nc-nd   <creativecommons> org licenses by (nc nd|nd nc)
cc-by-nc-sa   <creativecommons> org licenses by nc sa
cc-by-nc      <creativecommons> org licenses by nc
cc-by-nd      <creativecommons> org licenses by nd
cc-by-sa      <creativecommons> org licenses by sa
cc-by         <creativecommons> org licenses by
cc0           <creativecommons> org publicdomain zero
public-domain <creativecommons> org publicdomain mark
odbl          <opendatacommons> org licenses odbl
odc-by        <opendatacommons> org licenses by
pddl          <opendatacommons> org licenses pddl
ogl-uk        <nationalarchives> gov uk doc open government license
"""

# Sentences from the licence texts and their standard headers.
_WORDINGS = r"""
mit           permission is <hereby> granted free of charge to any person obtaining a copy of this
mit           notice shall be included in all copies or substantial <portions> of the software
x11           be used in advertising or otherwise to promote the sale use or other <dealings>
isc           distribute this software for any purpose with or without fee is <hereby> granted
hpnd          and its documentation for any purpose and without fee is <hereby> granted
postgresql    for any purpose without fee and without a written agreement is <hereby> granted
bsd           <redistribution> and use in source and binary forms with or without modification
bsd-3-clause  neither the names? of (\S+ ){1,20}may be used to <endorse> or promote products
bsd-4-clause  all advertising materials <mentioning> features or use of this software
apache-2      you may not use this file except in <compliance> with the license
apache-2      licensed to the <apache> software foundation asf under one or more contributor
apache-1.1    this product includes software developed by the <apache> software foundation
zlib          the origin of this software must not be <misrepresented>
zlib          altered source versions must be <plainly> marked as such
boost-1       is <hereby> granted free of charge to any person or organization obtaining a copy
ncsa          to deal with the software without <restriction> including without limitation
unlicense     this is free and <unencumbered> software released into the public domain
cc0           has <waived> all copyright and related or neighbou?ring rights
beerware      you think this stuff is worth it you can buy me a <beer>
json          the software shall be used for good not <evil>
blessing      in place of a legal notice here is a <blessing>
fsfap         are permitted in any medium without <royalty> provided the copyright notice
fsful         gives <unlimited> permission to copy (and or )?distribute (and modify )?it
ofl           is <hereby> granted free of charge to any person obtaining a copy of the font software
mpl-2         this source code form is subject to the terms of the <mozilla> public license v 2 0
mpl-2         if a copy of the <mpl> was not distributed with this file
artistic      (modify it|distributed|licensed|released) under the same terms as <perl>( itself)?
ruby          (modify it|distributed|licensed|released) under the same terms as <ruby>( itself)?
gpl-2         <gnu> general public license as published by (\S+ ){4,5}version 2
gpl-3         <gnu> general public license as published by (\S+ ){4,5}version 3
lgpl-2        <gnu> (library|lesser) general public license as published by (\S+ ){4,5}version 2
lgpl-2.1      <gnu> lesser general public license as published by (\S+ ){4,5}version 2 1
lgpl-3        <gnu> lesser general public license as published by (\S+ ){4,5}version 3
agpl-3        <gnu> affero general public license as published by (\S+ ){4,5}version 3
gfdl          with no <invariant> sections no front cover texts
proprietary   unauthori[sz]ed (copying|reproduction|distribution) (\S+ ){1,10}<prohibited>
proprietary   no part of this (\S+ ){1,3}may be <reproduced>
proprietary   may not be published broadcast rewritten or <redistributed>
proprietary   not be <reproduced> (\S+ ){0,10}without (\S+ ){0,4}(permission|consent)
proprietary   (software|product) is licensed not <sold>
"""

# Full and short licence names. {v} stands for an optional "version" or "v".
_NAMES = r"""
mit-0         <mit> (0|no attribution) license
mit           <mit> (expat |x11 |style )?licensed?
mit           license <mit>
mit           (licensed|released|distributed) under (the terms of )?(the )?<mit>
mit           <expat> license
x11           <x11> license
isc           <isc> licensed?
ncsa          <ncsa> (open source )?license
apache-2      <apache> (software |public )?license {v}2( 0)?
apache-2      <apache> {v}2( 0)? licensed?
apache-2      (license|under( the)?) <apache> {v}2( 0)?
apache-1.1    <apache> (software )?license {v}1 1
apache-1      <apache> (software )?license {v}1 0
0bsd          (0|zero) clause <bsd>
0bsd          <bsd> (0|zero) clause
bsd-2-clause  (2|two) clause <bsd>
bsd-2-clause  <bsd> (2|two) clause
bsd-2-clause  simplified <bsd> license
bsd-2-clause  <freebsd> license
bsd-3-clause  (3|three) clause <bsd>
bsd-3-clause  <bsd> (3|three) clause
bsd-3-clause  (new|modified|revised) <bsd> license
bsd-4-clause  (4|four) clause <bsd>
bsd-4-clause  <bsd> (4|four) clause
bsd-4-clause  (old|original) <bsd> license
agpl-3        (gnu )?<affero> (general public license|gpl) (agpl )?{v}3( 0)?
agpl          (gnu )?<affero> (general public license|gpl)
agpl-3        <agpl> {v}3( 0)?
agpl-3        <agplv3>
lgpl-3        (gnu )?<lesser> (general public license|gpl) (lgpl )?{v}3( 0)?
lgpl-2.1      (gnu )?<lesser> (general public license|gpl) (lgpl )?{v}2 1
lgpl-2        <gnu> library general public license( {v}2( 0)?)?
lgpl          (gnu )?<lesser> (general public license|gpl)
lgpl-3        <lgpl> {v}3( 0)?
lgpl-2.1      <lgpl> {v}2 1
lgpl-2        <lgpl> {v}2( 0)?
lgpl-3        <lgplv3>
lgpl-2.1      <lgplv2> 1
lgpl-2        <lgplv2>
gpl-3         <gnu> (general )?public license (gpl )?{v}3( 0)?
gpl-2         <gnu> (general )?public license (gpl )?{v}2( 0)?
gpl-1         <gnu> (general )?public license (gpl )?{v}1( 0)?
gpl-3         version 3 of the <gnu> general public license
gpl-2         version 2 of the <gnu> general public license
gpl           <gnu> (general )?public license
gpl-3         <gpl> {v}3( 0)?
gpl-2         <gpl> {v}2( 0)?
gpl-3         <gplv3>
gpl-2         <gplv2>
gfdl          <gnu> (free documentation license|fdl)
gfdl          <gfdl> {v}1 [123]
mpl-2         <mozilla> public license (mpl )?{v}2( 0)?
mpl-1.1       <mozilla> public license (mpl )?{v}1 1
mpl           <mozilla> public license
mpl-2         <mpl> {v}2( 0)?
mpl-1.1       <mpl> {v}1 1
npl           <netscape> public license
epl-2         <eclipse> public license (epl )?{v}2( 0)?
epl-1         <eclipse> public license (epl )?{v}1( 0)?
epl           <eclipse> public license
epl-2         <epl> {v}2 0
epl-1         <epl> {v}1 0
edl           <eclipse> distribution license
ipl           <ibm> public license
cddl          common development and <distribution> license
cddl          <cddl> {v}1 [01]
cpal          common public <attribution> license
eupl          <european> union public license
eupl          <eupl> {v}1 [012]
cecill-b      <cecill> b
cecill-c      <cecill> c
cecill        <cecill> (free software license|license|{v}2( [01])?)
artistic-2    <artistic> license {v}2( 0)?
artistic      (perl|clarified|under the) <artistic> license
afl           <academic> free license
ecl           <educational> community license
apsl          <apple> public source license
boost-1       <boost> software license
ms-pl         (license|under( the)?) ms <pl>
ms-rl         (license|under( the)?) ms <rl>
rpl           <reciprocal> public license
upl           universal <permissive> license
zlib          <zlib> (libpng )?license
libpng        <libpng> license
openssl       <openssl> license
openldap      <openldap> public license
curl          <curl> license
postgresql    <postgresql> license
python-2      <python> software foundation license
python-2      <psf> license
php           <php> license {v}3( 01?)?
ruby          <ruby> license
vim           <vim> license
zpl           <zope> public license
lppl          <latex> project public license
lppl          <lppl> {v}1 [0-3][a-c]?
w3c           <w3c> (software|document)( and document)?( notice and)? license
unicode       <unicode> (inc |data files and software )?license
icu           <icu> license
nasa          <nasa> open source agreement
mulan         <mulan> (psl|permissive software license)
blue-oak      blue <oak> model license
sleepycat     <sleepycat> (public )?license
erlang        <erlang> public license
wxwindows     <wxwindows> (library )?license
ofl           (sil )?open <font> license
ofl           <ofl> {v}1 [01]
ubuntu-font   <ubuntu> font license
unlicense     (the|license) <unlicense>
wtfpl         <wtfpl>
beerware      <beerware>
sspl          <server> side public license
sspl          <sspl> {v}1( 0)?
busl          <busl> 1 1
elastic       <elastic> license( {v}2( 0)?)?
polyform      <polyform> (noncommercial|shield|strict|perimeter|small business|free trial)
hippocratic   <hippocratic> license
commons-clause <commons> clause
openrail      (creativeml |bigscience |bigcode )?<openrail>( m)?
cc-by-nc-nd   <cc> by (nc nd|nd nc)
cc-by-nc-sa   <cc> by nc sa
cc-by-nc      <cc> by nc
cc-by-nd      <cc> by nd
cc-by-sa      <cc> by sa
cc-by         <cc> by ([1-4] [05]|licensed?)
cc-by-nc-nd   <attribution> non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa   <attribution> non ?commercial share ?alike
cc-by-nc      <attribution> non ?commercial
cc-by-nd      <attribution> no ?deriv(s|atives|ative works)
cc-by-sa      <attribution> share ?alike
cc-by         creative <commons> attribution (cc by )?([1-4] [05]|license)
cc-by-nc      <namensnennung> (nicht kommerziell|keine kommerzielle nutzung)
cc-by-nd      <namensnennung> keine bearbeitung(en)?
cc-by-sa      <namensnennung> weitergabe unter gleichen bedingungen
cc-by-nc      <attribution> pas d.utilisation commerciale
cc-by-nd      <attribution> pas de modification
cc-by-sa      <attribution> partage dans les mêmes conditions
cc-by-nc      (atribución|reconocimiento) <nocomercial>
cc-by-nd      (atribución|reconocimiento) <sinderivadas>
cc-by-sa      (atribución|reconocimiento) <compartirigual>
cc0           <cc0> (1 0|license|public domain|universal)
cc0           creative <commons> (zero|cc0)
odbl          open <database> license
odbl          <odbl>
odc-by        open data <commons> attribution license
pddl          public domain <dedication> and license
cdla          <cdla> (permissive|sharing)
ogl-uk        open <government> license {v}[123] 0
etalab        license <ouverte>
dl-de         <datenlizenz> deutschland
free-art      license art <libre>
public-domain (released|placed|dedicated) (in|into|to) the public <domain>
all-rights-reserved  all rights <reserved>
all-rights-reserved  alle rechte <vorbehalten>
all-rights-reserved  tous <droits> réservés
all-rights-reserved  todos los <derechos> reservados
all-rights-reserved  todos os <direitos> reservados
all-rights-reserved  tutti i <diritti> (sono )?riservati
all-rights-reserved  alle rechten <voorbehouden>
"""

# Mentions of a licence family that do not identify a specific licence.
_MENTIONS = r"""
apache           <apache> (software )?licensed?
bsd              <bsd> (style |like )?licensed?
gpl              (gnu|under( the)?) <gpl>
gpl              <gpl> licensed?
lgpl             <lgpl>
agpl             <agpl>
gfdl             <gfdl>
cddl             <cddl>
eupl             <eupl>
cc0              (license|under) <cc0>
cc-by            (license|under( a)?) <cc> by
creative-commons creative <commons> license
creative-commons some rights <reserved>
copyleft         <copyleft> license
public-domain    (is|are) in the public <domain>
proprietary      <proprietary> (license|and confidential)
proprietary      end user license <agreement>
"""

RULES = (
    *parse_rules(RuleKind.DENIAL, _DENIALS),
    *parse_rules(RuleKind.TAG, _TAGS),
    *parse_rules(RuleKind.WORDING, _WORDINGS),
    *parse_rules(RuleKind.NAME, _NAMES),
    *parse_rules(RuleKind.MENTION, _MENTIONS),
)
